"""Builders for small test corpora. All words, languages, pages and hosts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens.definitions import build_sql_query
from tests.builders import create_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ra", "to", "se", "pi"],
    "bb": ["sch", "ung", "ter", "ö", "ein", "ß", "ach", "mit"],
    "cc": ["до", "ны", "ра", "ви", "че", "ло", "сто", "я"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f\n",
    "one",
    "  Two\twords \n",
    "no\u00a0break\u2003wide\u2028separator \u0085 \u3000x",
    "ÉCOLE École 😀😀 漢字 e\u0301 İ\x00zero",
    "it's  we'll\n\n\n 'd <|endoftext|> <s> </s> <unk> <0x41> trailing  ",
    "# * $ % & | < >\r\n# * $ % & | < >\r\n",
    "x" * 5000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words_of(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "id row salt size count counts score kept rule rank piece start length offset ids sequence_id node component"
        " component_id document result runs language vector host path verdict payload sha1 original held_out"
    )
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
    return connection.sql(build_sql_query(name)).to_arrow_table()
