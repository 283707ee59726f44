"""An ingested release: the thirteen source tables stored as Parquet in one directory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.sources.files import exists
from grantmill.sources.schemas import EXTRA_FIELDS_COL, SOURCE_TABLES

_COMBINED_LOOKUP = "cpc_lookup"
_LOOKUP_LEVELS = {"cpc3_id": 3, "cpc4_id": 4}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def extra_columns(df: DataFrame) -> list[str]:
    """Return the columns to select to pass through extra fields; empty if ``df`` has none."""
    return [EXTRA_FIELDS_COL] if EXTRA_FIELDS_COL in df.columns else []


class Release(Mapping[str, DataFrame]):
    """A mapping of source tables by name, loaded lazily from ``<tables_dir>/<name>.parquet``.

    The two CPC class lookups may also be stored as one ``cpc_lookup`` table with a ``cpc_level``
    column. If ``further_columns`` is set, tables ingested with extra columns expose them in
    ``EXTRA_FIELDS_COL``.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str, further_columns: bool = False
    ):
        self._spark = spark
        self._tables_dir = tables_dir
        self._further_columns = further_columns

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_combined(name):
            reader = self._spark.read.schema("id bigint, class string, cpc_level int")
            lookup_df = reader.parquet(self.path(name))
            return lookup_df.filter(F.col("cpc_level") == _LOOKUP_LEVELS[name]).drop(
                "cpc_level"
            )
        if self._further_columns and SOURCE_TABLES[name].open_ended:
            return self._spark.read.parquet(self.path(name))
        return self._spark.read.schema(SOURCE_TABLES[name].stored_schema).parquet(
            self.path(name)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def path(self, name: str) -> str:
        """Return the storage path of a source table."""
        return table_path(
            self._tables_dir, _COMBINED_LOOKUP if self._is_combined(name) else name
        )

    def _is_combined(self, name: str) -> bool:
        standalone_path = table_path(self._tables_dir, name)
        return name in _LOOKUP_LEVELS and not exists(self._spark, standalone_path)
