"""Reassemble multiline records in delimited files whose quoted fields contain line breaks.

Whether a line starts inside a quoted field depends on all preceding lines, which is why CSV readers process such files
in a single task. However, a line can only preserve the quote state, toggle it, or reset it to a fixed value. The state
can therefore be derived from the last reset and the number of toggles since, without scanning the file sequentially.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.operators.ordered import CountBefore, LastBefore, with_running_aggregates
from subtally.operators.skew import salted_join
from subtally.workspace import materialize

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'


def number_records(
    lines: DataFrame, keys: Sequence[str], order_by: Sequence[str], separator: str
) -> DataFrame:
    """Add each line's ``record_no`` and whether it starts (``continues``) or ends (``open``) inside a quoted field.

    A quote opens a quoted field only at the start of a field. The result is materialized.
    """
    escaped_sep = re.escape(separator)
    open_quote_pattern = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{_QUOTED_TEXT}\z'
    match_inputs = {"opens": F.col("line"), "keeps_open": F.concat(F.lit('"'), "line")}
    is_continuation = "(coalesce(settled, false) != (flips % 2 = 1))"
    lines_with_state = with_running_aggregates(
        lines.withColumns(
            {
                name: text.rlike(open_quote_pattern)
                for name, text in match_inputs.items()
            }
        ),
        keys,
        order_by,
        {"flips": CountBefore(F.expr("opens AND NOT keeps_open"))},
        {
            "settled": LastBefore(
                F.expr("if(opens = keeps_open, opens != (flips % 2 = 1), NULL)")
            )
        },
        {"earlier_records": CountBefore(F.expr(f"NOT {is_continuation}"))},
    )
    return materialize(
        lines_with_state.selectExpr(
            *lines.columns,
            f"earlier_records + int(NOT {is_continuation}) AS record_no",
            f"{is_continuation} AS continues",
            f"if({is_continuation}, keeps_open, opens) AS open",
        )
    )


def merge_multiline_records(
    lines: DataFrame, separator: str, most_lines: int = 1000
) -> DataFrame:
    """Merge each multiline record into a single row that keeps the number of its first line.

    Lines are joined with ``\\n``. A record whose quote is not closed within ``most_lines`` lines is treated as
    malformed, and its lines are left unmerged to be validated individually.
    """
    record_keys = ["file_name", "record_no"]
    numbered_lines = number_records(lines, ["file_name"], ["line_no"], separator)
    fragments = numbered_lines.filter("continues OR open")
    complete_records = (
        fragments.groupBy(*record_keys)
        .agg(
            F.min("line_no").alias("first_no"),
            (~F.min("open") & (F.count("*") <= most_lines)).alias("closed"),
        )
        .filter("closed")
    )
    metadata_aggs = [
        F.min(name).alias(name)
        for name in lines.drop("file_name", "line_no", "line").columns
    ]
    merged_records = (
        salted_join(fragments, complete_records, record_keys, "left")
        .groupBy("file_name", F.coalesce("first_no", "line_no").alias("line_no"))
        .agg(
            F.expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY line_no) AS line"),
            *metadata_aggs,
        )
    )
    return (
        numbered_lines.filter("NOT (continues OR open)")
        .select(*lines.columns)
        .unionByName(merged_records)
    )
