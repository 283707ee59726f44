"""First-inventor addresses of patents and last known locations of inventors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import join_keeping_keys, skew_join
from grantmill.operators.ranking import latest_per_key, top_k_per_group
from grantmill.operators.rows import distinct_non_null, fill_nulls, drop_nulls

ADDRESS_PARTS = ("city", "state", "country")
COUNTRY_COL = "patent_first_inv_country"


def clean_raw_addresses(rawlocation: DataFrame) -> DataFrame:
    """Drop addresses with a null id and fill null address fields with ``''``."""
    addresses = rawlocation.select(F.col("id").alias("rawlocation_id"), *ADDRESS_PARTS)
    return fill_nulls(drop_nulls(addresses, "rawlocation_id"), "")


def first_inventors(mentions: DataFrame) -> DataFrame:
    """Return the inventors listed with sequence 0. A patent can have zero, one or several."""
    return mentions.filter(F.col("sequence") == 0)


def first_inventor_addresses(mentions: DataFrame, rawlocation: DataFrame) -> DataFrame:
    """Return ``patent_no`` and the raw address of each first inventor in ``mentions``."""
    first_mentions = first_inventors(mentions).select("patent_no", "rawlocation_id")
    joined = skew_join(
        first_mentions, clean_raw_addresses(rawlocation), "rawlocation_id"
    )
    address_cols = [
        F.col(part).alias(f"patent_first_inv_{part}") for part in ADDRESS_PARTS
    ]
    return joined.select("patent_no", *address_cols)


def newest_grants(
    records: DataFrame, filing_dates: DataFrame | None = None
) -> DataFrame:
    """Return the latest record by grant date for each patent number in the master table.

    Omit ``filing_dates`` if all ``records`` are known to have an application.
    """
    grants = records.select("patent_no", "pid", "grant_date").fillna(
        {"grant_date": "0"}
    )
    latest_grants = latest_per_key(grants, "patent_no", "grant_date", ["pid"])
    if filing_dates is None:
        return latest_grants
    return latest_grants.join(distinct_non_null(filing_dates, "patent_no"), "patent_no")


def inventor_location_history(links: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each inventor's location as of the grant date of each of their patents."""
    return skew_join(links, grants, "patent_no").select(
        "inv_str", "pid", "grant_date", "location_id"
    )


def latest_sightings(seen: DataFrame) -> DataFrame:
    """Return each inventor's latest history record, even if only older ones have a location."""
    return latest_per_key(seen, "inv_str", "grant_date", ["pid", "location_id"])


def with_locations(df: DataFrame, place: DataFrame) -> DataFrame:
    """Left join the standardized location on ``location_id``; unmatched rows get nulls."""
    return join_keeping_keys(
        df, place.select("id", *ADDRESS_PARTS), "location_id", "id", "left"
    )


def last_known_locations(
    latest_links: DataFrame, inventors: DataFrame, place: DataFrame
) -> DataFrame:
    """Return each inventor's name and the location of their record in ``latest_links``."""
    first_records = top_k_per_group(inventors, ["inv_str"], ["inv_id"], 1)
    joined = with_locations(latest_links.join(first_records, "inv_str"), place)
    return joined.select("inv_id", "inv_str", "name_first", "name_last", *ADDRESS_PARTS)
