"""Inputs for the named queries: a site's tables, date range and settings."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrylens.operators.heavy_visitors import heavy_visitors
from entrylens.operators.hits import dated_hits
from entrylens.operators.joins import SaltedLookup
from entrylens.settings import DEFAULT_SETTINGS, Settings
from entrylens.sources import schemas
from entrylens.sources.export import Export


@dataclass(frozen=True)
class Inputs:
    """Input configuration. `folder` contains one Parquet file or directory, `<name>.parquet`, per table.

    `hits` optionally points to another location, in any layout that `Export` supports. Only hits dated from `first`
    to `last` are read.
    """

    folder: str
    hits: str | None = None
    first: date = date.min
    last: date = date.max
    settings: Settings = DEFAULT_SETTINGS


# A plain path selects all dates in that directory, with the default settings.
Source = str | Inputs


class Dataset:
    """Reader for the tables of a `Source`."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.inputs = source if isinstance(source, Inputs) else Inputs(str(source))
        self.settings = self.inputs.settings

    @cached_property
    def export(self) -> Export:
        return Export(
            self.spark,
            self.inputs.hits or self.path("web_hits"),
            self.inputs.first,
            self.inputs.last,
        )

    def raw_hits(self) -> DataFrame:
        """Read the nested export, one row per hit."""
        return self.export.read()

    def hits(self) -> DataFrame:
        """Return the flattened hits that have a valid date."""
        return dated_hits(self.raw_hits(), self.settings)

    def heavy_visitors(self, by_day: bool = True) -> SaltedLookup:
        """Return a lookup of the high-volume visitors that cause skew, such as proxies and crawlers."""
        return heavy_visitors(self.raw_hits(), by_day)

    def feed(self) -> DataFrame:
        """Read the raw JSON lines delivered after the export cutoff."""
        return self._read("hit_feed", schemas.FEED_LINE_SCHEMA)

    def report(self) -> DataFrame:
        """Read the daily report table that both funnels are appended to."""
        return self._read("funnel_report", schemas.REPORT_SCHEMA)

    def tracking_codes(self) -> DataFrame:
        """Read the manually maintained registry that maps tracking codes to channels."""
        return self._read("tracking_codes", schemas.TRACKING_CODE_SCHEMA)

    def profiles(self) -> DataFrame:
        """Read each team's funnel settings."""
        return self._read("funnel_settings", schemas.FUNNEL_PROFILE_SCHEMA)

    def erasure_requests(self) -> DataFrame:
        """Read the visitors' data erasure requests."""
        return self._read("erasure_requests", schemas.ERASURE_REQUEST_SCHEMA)

    def path(self, table: str) -> str:
        return f"{self.inputs.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
