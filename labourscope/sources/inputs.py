"""Access to the input data folder for the jobs in `plans`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from labourscope.schemas import DATASETS, DICTIONARY, DOUBLE
from labourscope.sources import storage
from labourscope.sources.loaded_tables import SETTINGS_FILE, read_loaded
from labourscope.sources.trees import is_packed, open_tree, with_content

_DATASETS_BY_TABLE = {dataset.table: dataset for dataset in DATASETS}


def with_finite_amounts(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns.

    They represent missing values, but Spark would sort them above any real amount.
    """
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    finite_or_null = "IF(abs({0}) < double('Infinity'), {0}, NULL)"
    return df.withColumns(
        {name: expr(finite_or_null.format(f"`{name}`")) for name in double_columns}
    )


def combine_inboxes(survey_files: DataFrame, amendments: DataFrame) -> DataFrame:
    """Union the dictionary folder from `amendments` with all other folders from `survey_files`."""
    is_amendment = F.col("path").startswith(f"{DICTIONARY.folder}/")
    survey_files = survey_files.filter(~is_amendment)
    amendments = amendments.filter(is_amendment)
    if is_packed(survey_files) != is_packed(amendments):
        survey_files = with_content(survey_files)
        amendments = with_content(amendments)
    return survey_files.unionByName(amendments)


@dataclass(frozen=True)
class DataFolder:
    """A folder of input tables and file trees.

    Tables and packed trees are stored as `NAME.parquet`, and unpacked trees as the folder `NAME`.
    A warehouse can also be used as a data folder, exposing its loaded tables.
    """

    spark: SparkSession
    root: str

    def has_table(self, name: str) -> bool:
        return self._has_parquet(name) or self._is_loaded(name)

    def _has_parquet(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.root}/{name}.parquet")

    def _is_loaded(self, name: str) -> bool:
        return name in _DATASETS_BY_TABLE and storage.exists(
            self.spark, f"{self.root}/{SETTINGS_FILE}"
        )

    def stored(self, name: str) -> DataFrame:
        """Read a table as stored, for jobs that rewrite it."""
        if not self._has_parquet(name) and self._is_loaded(name):
            return read_loaded(self.spark, self.root, _DATASETS_BY_TABLE[name])
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table for numeric analysis, replacing NaN and infinity with null."""
        return with_finite_amounts(self.stored(name))

    def weighted(self, name: str, *positive_columns: str) -> DataFrame:
        """Return the `table` rows where the weight and all `positive_columns` are positive.

        The filter is applied to the stored columns so that it is pushed down to the Parquet scan.
        """
        predicates = (
            f"{col} > 0 AND {col} < double('Infinity')"
            for col in ("fexp", *positive_columns)
        )
        return with_finite_amounts(self.stored(name).filter(" AND ".join(predicates)))

    def tree(self, name: str, location: str | None = None) -> DataFrame:
        """Read a file tree as one row per file. If given, `location` overrides the default path."""
        if location is None and self._has_parquet(name):
            return open_tree(self.spark, f"{self.root}/{name}.parquet")
        location = location or f"{self.root}/{name}"
        if not storage.exists(self.spark, location):
            raise FileNotFoundError(f"There is no file tree at {location}")
        return open_tree(self.spark, location)

    def inbox(self) -> DataFrame:
        """Return all files pending ingestion: persons, dwellings and dictionary amendments."""
        return combine_inboxes(self.tree("inbox_files"), self.tree("dictionary_files"))
