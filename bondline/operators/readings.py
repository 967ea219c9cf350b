"""Scans and typing of reading tables.

Raw reading tables repeat replayed rows with the same ``reading_id``; every
operator here works on distinct readings. Dropping replays is one
aggregation keyed by ``reading_id`` with map-side combining, so no key can be
hot: a replay repeats one row a few times at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondline.functions.timegrid import in_window
from bondline.functions.values import nan_to_null, parse_side_time, strip_text, to_number
from bondline.settings import DEFAULT_WINDOW, NO_LOT_SENTINEL, StudyWindow
from bondline.sources.catalogue import catalogue_dimension, tag_names


READING_COLUMNS = ("reading_id", "result_on", "site", "pl_desc", "var_id", "result")


def distinct_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``reading_id``.

    Replays are exact copies, so a distinct over the needed columns (always
    including ``reading_id``) keeps one row per id. The projection comes first,
    so only those columns are read and hashed.
    """
    if columns is None:
        return readings.dropDuplicates(["reading_id"])
    cols = list(dict.fromkeys(["reading_id", *columns]))
    return readings.select(*cols).distinct()


def catalogue_tags(catalogue: DataFrame, line: str, source: str) -> list[int]:
    """Tag ids the catalogue lists for one line and source (a small, bounded list)."""
    rows = (
        catalogue_dimension(catalogue)
        .where((F.col("line") == line) & (F.col("source") == source) & F.col("tag_id").isNotNull())
        .select("tag_id")
        .distinct()
        .collect()
    )
    return sorted(r.tag_id for r in rows)


def tag_ids(catalogue: DataFrame, source: str, names: Sequence[str]) -> list[int]:
    """Tag ids that any line uses for the named measures of one source (a small, bounded list)."""
    named = tag_names(catalogue, source).where(F.col("name").isin(list(names)))
    return sorted({r.var_id for r in named.select("var_id").collect()})


def scan_tag_readings(
    readings: DataFrame,
    lines: Sequence[str],
    tags: Iterable[int],
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Distinct readings of the given lines and tag ids inside the study window.

    The line, tag and time predicates are literal, so they reach the Parquet scan.
    """
    return distinct_readings(
        readings.where(
            F.col("pl_desc").isin(list(lines))
            & F.col("var_id").isin([int(t) for t in tags])
            & in_window("result_on", window)
        ),
        ["reading_id", "site", "var_id", "result_on", "result"],
    )


def scan_historian(
    historian: DataFrame, tag_name: str, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """One named historian series in the shape of tag readings: ``site, result_on, value``."""
    return historian.where((F.col("tag_name") == tag_name) & in_window("ts", window)).select(
        "site",
        F.col("ts").alias("result_on"),
        nan_to_null("value_double").alias("value"),
    )


def named_readings(readings: DataFrame, catalogue: DataFrame, source: str) -> DataFrame:
    """Adds ``name``: the catalogue's measure name of ``(pl_desc, var_id)``, null if uncatalogued.

    The catalogue is a hand-kept dimension; Spark broadcasts it while it is small.
    """
    names = tag_names(catalogue, source)
    return readings.join(names, ["pl_desc", "var_id"], "left")


def typed_readings(
    readings: DataFrame,
    catalogue: DataFrame,
    source: str,
    window: StudyWindow | None = None,
    lines: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    keep: Sequence[str] = READING_COLUMNS,
) -> DataFrame:
    """Distinct readings with ``name``, ``result_text``, numeric ``value`` and ``is_lot``.

    Optional filters restrict lines, measure names and the study window; line and
    time filters are applied before the replay aggregation so they are pushed to
    the scan. ``keep`` lists the raw columns carried through.
    """
    df = readings
    if lines is not None:
        df = df.where(F.col("pl_desc").isin(list(lines)))
    if names is not None:
        # The catalogue is small: turn the wanted names into tag ids so the
        # tag filter reaches the scan and the replay aggregation sees only them.
        df = df.where(F.col("var_id").isin(tag_ids(catalogue, source, names)))
    if window is not None:
        df = df.where(in_window("result_on", window))
    df = named_readings(distinct_readings(df, keep), catalogue, source)
    if names is not None:
        df = df.where(F.col("name").isin(list(names)))
    return df.withColumns({
        "result_text": strip_text("result"),
        "value": to_number("result"),
        "is_lot": F.coalesce(F.col("name") == "Lot", F.lit(False)),
    })


def lot_text(result_text: Column, sentinel: str = NO_LOT_SENTINEL) -> Column:
    """The lot named by a lot record; the no-lot sentinel and null give null."""
    return F.when(result_text != sentinel, result_text)


def side_readings_parsed(
    side: DataFrame, catalogue: DataFrame, lines: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Side-loaded rows of the given lines and measures with parsed ``ts`` and ``name`` (copies kept).

    Other rows are left out by their tag ids before any time is parsed.
    """
    wanted = side.where(F.col("pl_desc").isin(list(lines)) & F.col("var_id").isin(tag_ids(catalogue, "side", names)))
    return named_readings(wanted, catalogue, "side").where(F.col("name").isin(list(names))).withColumn(
        "ts", parse_side_time("result_on")
    )
