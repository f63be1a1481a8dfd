"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.reuse import spark_fs_delete
from tagloom.session import scratch_path

# Words are runs of anything but the space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"

# Folders that ``stored`` has written for the step that is being built, if someone removes them afterwards.
_on_the_way: ContextVar[list[str] | None] = ContextVar("_on_the_way", default=None)


def whole_text(col: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array, empty for a text without words."""
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    What follows starts from the table: steps that use it twice don't compute
    it twice, and a lost executor costs a read instead of the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _on_the_way.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``step`` as by ``stored``, without the tables that the step stored on its way there.

    They go only once the result is written. If the step fails, they stay.
    """
    written: list[str] = []
    outer = _on_the_way.set(written)
    try:
        result = step()
    finally:
        _on_the_way.reset(outer)
    result = stored(result, name)
    spark_fs_delete(written)
    return result


def with_new_text(rows: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the struct ``row`` of ``rows``, with a new text.

    ``n_chars``, where there is such a column, follows the new text.
    """
    rows = rows.select("row", text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
