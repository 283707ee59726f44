"""How the 32 outputs of the research database derive from the source tables and each other."""

from collections.abc import Callable, Mapping
from functools import partial, wraps
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.rows import fill_nulls
from grantmill.plans import classes, locations, parties, patents
from grantmill.plans.classes import Level
from grantmill.plans.locations import COUNTRY_COL
from grantmill.plans.patents import CITATIONS_COL
from grantmill.sources.release import extra_columns
from grantmill.sources.schemas import EXTRA_FIELDS_COL
from grantmill.sources.staging import Store, stage

_OWNER_LABELS = ("asg_id", "assignee")
_INVENTOR_LABELS = ("inv_id", "name_first", "name_last")


def _shared(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a step that several outputs read. It is stored once, whichever thread asks first."""

    @wraps(step)
    def stored_once(database: "Database", *args: Level, **named: Level) -> DataFrame:
        plan = partial(step, database, *args, **named)
        if database._store is None:
            return plan()
        key = (step.__name__, *args, *named.values())
        with database._locks.setdefault(key, Lock()):
            if key not in database._stored:
                database._stored[key] = database._store(plan(), step.__name__)
        return database._stored[key]

    return stored_once


class Database:
    """The research database of one release.

    ``tables`` maps source table names to frames, like ``sources.release.Release``. By default every
    method plans its rows straight from those tables, which suits a single output. To build
    many outputs, pass a ``store`` such as ``Scratch.stage``, and shared steps are computed once.
    Reports per class are then also made for both levels together. If the citations of these tables
    have been counted already, ``finished_counts`` fetches those counts for the master table.
    Methods without a docstring hand the right tables to a function that has one.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        store: Store | None = None,
        finished_counts: Callable[[], DataFrame] | None = None,
    ):
        self._tables = tables
        self._store = store
        self._finished_counts = finished_counts
        self._stored: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, Lock] = {}

    def output(self, name: str) -> DataFrame:
        """One of the ``OUTPUTS``."""
        rows = OUTPUTS[name](self)
        return rows.select(
            *(
                f"{EXTRA_FIELDS_COL}.*" if own == EXTRA_FIELDS_COL else own
                for own in rows.columns
            )
        )

    def records(self) -> DataFrame:
        return patents.utility_records(self._tables["patent"])

    def abstracts(self) -> DataFrame:
        return self.records().select(
            "pid", F.col("patent_no").alias("patent_number"), "abstract"
        )

    def base_records(self) -> DataFrame:
        return self.records().select("pid", "patent_no", "grant_date", "title")

    def filings(self) -> DataFrame:
        return patents.filings(self._tables["application"])

    @_shared
    def citation_counts(self) -> DataFrame:
        return patents.citation_counts(self._tables["uspatentcitation"])

    @_shared
    def filed_records(self) -> DataFrame:
        return patents.filed_records(self.records(), self.filings())

    @_shared
    def filed_numbers(self) -> DataFrame:
        return patents.filed_numbers(self.records(), self.filings())

    @_shared
    def master(self) -> DataFrame:
        counts = (
            self._finished_counts() if self._finished_counts else self.citation_counts()
        )
        return patents.build_master_table(self.records(), self.filings(), counts)

    def organizations(self) -> DataFrame:
        return parties.organizations(self._tables["assignee"])

    def inventors(self) -> DataFrame:
        return parties.inventors(self._tables["inventor"])

    def owner_links(self) -> DataFrame:
        return parties.owner_links(self._tables["patent_assignee"])

    def inventor_links(self) -> DataFrame:
        return parties.inventor_links(self._tables["patent_inventor"])

    def patent_owners(self) -> DataFrame:
        return parties.resolve_links(
            self.owner_links(),
            self.records(),
            self.organizations(),
            "asg_str",
            "asg_id",
        )

    def patent_inventors(self) -> DataFrame:
        return parties.resolve_links(
            self.inventor_links(), self.records(), self.inventors(), "inv_str", "inv_id"
        )

    @_shared
    def first_inventor_addresses(self) -> DataFrame:
        mentions = patents.normalize_utility_patent_id(self._tables["rawinventor"])
        return locations.first_inventor_addresses(mentions, self._tables["rawlocation"])

    def patent_addresses(self) -> DataFrame:
        """Each first inventor's address, once per master row."""
        return self._per_master_row(self.first_inventor_addresses())

    def newest_grants(self) -> DataFrame:
        if self._store is not None:
            return locations.newest_grants(self.filed_records())
        return locations.newest_grants(self.records(), self.filings())

    def latest_sightings(self) -> DataFrame:
        seen = locations.inventor_location_history(
            self.inventor_links(), self.newest_grants()
        )
        return locations.latest_sightings(seen)

    def inventor_locations(self) -> DataFrame:
        latest = self.latest_sightings()
        return locations.last_known_locations(
            latest, self.inventors(), self._tables["place"]
        )

    @_shared
    def class_triples(self) -> DataFrame:
        return classes.class_triples(self._tables["cpc_current"])

    def patent_triples(self) -> DataFrame:
        """Each distinct subsection and group pair, once per master row."""
        return self._per_master_row(self.class_triples())

    @_shared
    def listed_classes(self, level: Level) -> DataFrame:
        return classes.listed_classes(
            self.class_triples(), self._tables[level.lookup], level
        )

    @_shared
    def class_lists(self) -> DataFrame:
        listed = {level: self.listed_classes(level) for level in Level}
        return classes.class_lists(listed, self.filed_numbers())

    @_shared
    def classified_records(self) -> DataFrame:
        """The keys of each master record with its ``classes``. Only filed numbers have a list."""
        lists = self.class_lists().select("patent_no", "classes")
        return skew_join(self.records().select("pid", "patent_no"), lists, "patent_no")

    def patent_classes(self, level: Level) -> DataFrame:
        """Each master record's classes, once however many applications the patent has."""
        # The lists of classes do not carry a lookup's further columns.
        if self._store is None or extra_columns(self._tables[level.lookup]):
            filed = self.filings().select("patent_no").distinct()
            filed_classes = self.listed_classes(level).join(filed, "patent_no")
            rows = skew_join(
                self.records().select("pid", "patent_no"), filed_classes, "patent_no"
            )
        else:
            rows = classes.filter_by_level(
                classes.explode_classes(self.classified_records()), level
            )
        number = F.col("patent_no").alias("patent_number")
        return rows.select("pid", number, "class", "class_id", *extra_columns(rows))

    @_shared
    def classified_master(self) -> DataFrame:
        """The master rows with their ``classes``, so that a title is moved and stored only once."""
        lists = self.class_lists().select("patent_no", "classes")
        return skew_join(self.master(), lists, "patent_no")

    def class_members(self, level: Level) -> DataFrame:
        """Each master row once per class."""
        if self._store is None:
            members = skew_join(self.master(), self.listed_classes(level), "patent_no")
        else:
            members = classes.filter_by_level(
                classes.explode_classes(self.classified_master()), level
            )
        return members.select(
            "pid",
            "app_date",
            "grant_date",
            CITATIONS_COL,
            "class_id",
            "class",
            "title",
            F.col("patent_no").alias("patent_number"),
        )

    def class_patents(self, level: Level) -> DataFrame:
        return self.class_members(level).drop("class", "patent_number")

    def leading_members(self, level: Level, metric: str) -> DataFrame:
        return classes.top_k_per_class(
            self.class_members(level), metric, ["pid", "app_date"]
        )

    def leading_patents(self, level: Level, metric: str) -> DataFrame:
        """The ``leading_members``, planned so that the titles of the others are never shuffled.

        Stored members are cut to their leaders as they are read. Otherwise the ranking runs without
        titles, and is staged so that Spark knows its size when it joins them on.
        """
        leaders = self.leading_members(level, metric)
        if self._store is not None:
            return leaders
        titles = fill_nulls(self.records().select("pid", "title"), 0)
        titled = skew_join(stage(leaders.drop("title"), "leaders"), titles, "pid")
        return titled.select(*leaders.columns)

    @_shared
    def weighted_classes(self, level: Level) -> DataFrame:
        """Each number's classes, weighted by its number of master rows."""
        listed = self.listed_classes(level)
        return classes.weighted_classes(
            listed, self.filed_numbers(), _master_row_count()
        )

    @_shared
    def owner_counts_by_level(self) -> DataFrame:
        links = self.owner_links()
        counts = classes.count_per_level(
            self.class_lists(), _master_row_count(), links, "asg_str"
        )
        return classes.add_party_labels(
            counts, self.organizations(), "asg_str", _OWNER_LABELS
        )

    def owner_counts(self, level: Level) -> DataFrame:
        if self._store is not None:
            return classes.filter_by_level(self.owner_counts_by_level(), level)
        weighted = self.weighted_classes(level)
        counts = classes.count_per_class(weighted, self.owner_links(), "asg_str")
        return classes.add_party_labels(
            counts, self.organizations(), "asg_str", _OWNER_LABELS
        )

    @_shared
    def inventor_counts_by_level(self) -> DataFrame:
        links = self.inventor_links()
        counts = classes.count_per_level(
            self.class_lists(), _master_row_count(), links, "inv_str"
        )
        return classes.add_party_labels(
            counts, self.inventors(), "inv_str", _INVENTOR_LABELS
        )

    def inventor_counts(self, level: Level) -> DataFrame:
        if self._store is not None:
            return classes.filter_by_level(self.inventor_counts_by_level(), level)
        weighted = self.weighted_classes(level)
        counts = classes.count_per_class(weighted, self.inventor_links(), "inv_str")
        return classes.add_party_labels(
            counts, self.inventors(), "inv_str", _INVENTOR_LABELS
        )

    def country_weights(self, level: Level) -> DataFrame:
        """Each number's classes, weighted as the country counts define it.

        Those counts pair class members with patent addresses. Both have a row per application,
        so a patent with n applications counts n * n times.
        """
        listed = self.listed_classes(level)
        return classes.weighted_classes(listed, self.filed_numbers(), _row_pair_count())

    @_shared
    def country_counts_by_level(self) -> DataFrame:
        addresses = self.first_inventor_addresses()
        return classes.count_per_level(
            self.class_lists(), _row_pair_count(), addresses, COUNTRY_COL
        )

    def country_counts(self, level: Level) -> DataFrame:
        if self._store is not None:
            return classes.filter_by_level(self.country_counts_by_level(), level)
        return classes.count_per_class(
            self.country_weights(level), self.first_inventor_addresses(), COUNTRY_COL
        )

    def leading_owners(self, level: Level) -> DataFrame:
        return classes.top_k_per_class(self.owner_counts(level), "cnts", ["asg_id"])

    def leading_inventors(self, level: Level) -> DataFrame:
        return classes.top_k_per_class(self.inventor_counts(level), "cnts", ["inv_id"])

    def leading_countries(self, level: Level) -> DataFrame:
        return classes.top_k_per_class(
            self.country_counts(level), "cnts", [COUNTRY_COL]
        )

    def _per_master_row(self, rows: DataFrame) -> DataFrame:
        keys = self.filed_records().select("patent_no", "pid")
        return skew_join(rows, keys, "patent_no").select(*rows.columns, "pid")


def _master_row_count() -> Column:
    return F.col("records") * F.col("filings")


def _row_pair_count() -> Column:
    return _master_row_count() * F.col("filings")


_OUTPUTS_PER_LEVEL = {
    "patent_cpc{}": Database.patent_classes,
    "cpc{}_patent_info": Database.class_patents,
    "cpc{}_assignee_cnts": Database.owner_counts,
    "cpc{}_inventor_cnts": Database.inventor_counts,
    "cpc{}_country_cnts": Database.country_counts,
    "cpc{}_patent_info_grant_date_top5": partial(
        Database.leading_patents, metric="grant_date"
    ),
    "cpc{}_patent_info_citation_top5": partial(
        Database.leading_patents, metric=CITATIONS_COL
    ),
    "cpc{}_assignee_cnts_top5": Database.leading_owners,
    "cpc{}_inventor_cnts_top5": Database.leading_inventors,
    "cpc{}_country_cnts_top5": Database.leading_countries,
}

OUTPUTS: dict[str, Callable[[Database], DataFrame]] = {
    "assignee": Database.organizations,
    "inventor": Database.inventors,
    "patent_abstract": Database.abstracts,
    "patent_utility_temp": Database.base_records,
    "application": Database.filings,
    "patn_citation": Database.citation_counts,
    "patent_utility": Database.master,
    "patent_assignee": Database.patent_owners,
    "patent_inventor": Database.patent_inventors,
    "patent_extra_info": Database.patent_addresses,
    "inventor_lastknown_location": Database.inventor_locations,
    "patent_cpc": Database.patent_triples,
    **{
        name.format(level.value): partial(plan, level=level)
        for name, plan in _OUTPUTS_PER_LEVEL.items()
        for level in Level
    },
}
