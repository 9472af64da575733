"""Helpers for building small test inputs. All people, devices and figures in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.sinks.versions import VersionStore
from subtally.sources.exports import PAYMENT_HEADER
from subtally.sources.tables import PAYMENT_FIELDS, SCHEMAS

OK = "Успешно"
CANCELLED = "Отменён"
AUTOPAY = "Автоплатеж"
PRIMARY = "Первичный"

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Missing keys become null; dates and decimals may be strings."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    for field in struct_type:
        parser = _PARSERS.get(field.dataType.typeName())
        for record in records:
            if parser and record.get(field.name) is not None:
                record[field.name] = parser(str(record[field.name]))
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of the named warehouse table."""
    return make_df(spark, SCHEMAS[name], rows)


def make_payment(
    payment_id: str, paid_at: str | None, kind: str = "autopay", **overrides
) -> dict:
    """Build a successful ``promo``, ``autopay`` or ``primary`` payment record for the default subscription."""
    return {
        "payment_id": payment_id,
        "amount": 1 if kind == "promo" else 349,
        "status": OK,
        "paid_at": paid_at,
        "pack_id": 10,
        "pack_name": "P10",
        "email": "a@example.com",
        "device_id": "aa01",
        "app": "ANDROID | Demo",
        "payment_type": AUTOPAY if kind == "autopay" else PRIMARY,
        "is_promo": int(kind == "promo"),
        "exported_on": "2025-06-01",
        **overrides,
    }


_PACK_20 = {"pack_id": 20, "pack_name": "P20"}
_PAYER_B = {"email": "b@example.com", "device_id": "bb02"}
_PAYER_C = {"email": "c@example.com", "device_id": "cc03"}

# Three payers whose histories give different results under each policy, install mode and deduplication rule.
SAMPLE_PAYMENTS = [
    make_payment("01", "2024-12-01 10:00", "promo"),
    make_payment("02", "2024-12-31 10:00"),
    make_payment("03", "2025-01-28 10:00"),
    make_payment("04", "2025-01-30 10:00", payment_type=" АВТОПЛАТЕЖ "),
    make_payment("05", "2024-11-20 10:00", "promo", **_PACK_20),
    make_payment("06", "2024-12-20 10:00", **_PACK_20),
    make_payment("07", "2025-01-02 10:00", "primary", **_PAYER_B),
    make_payment("08", "2025-02-02 10:00", **_PAYER_B),
    make_payment("09", "2025-03-02 10:00", is_promo=None, **_PAYER_B),
    make_payment("10", "2025-01-05 10:00", "promo", payment_type=AUTOPAY, **_PAYER_C),
    make_payment("11", "2025-01-06 10:00", "primary", amount=199, **_PAYER_C),
    make_payment("12", "2025-02-05 10:00", amount=199, status=CANCELLED, **_PAYER_C),
    make_payment("13", "2025-02-06 10:00", amount=199, status="УСПЕШНО", **_PAYER_C),
    make_payment("14", None, amount=199, **_PAYER_C),
    make_payment("15", "2025-02-07 10:00", email=None, device_id="dd04"),
    make_payment(
        "16",
        "2025-02-08 10:00",
        "primary",
        email="d@example.com",
        device_id="dd04",
        pack_id=None,
        pack_name=None,
    ),
]
SAMPLE_INSTALLS = [
    (1, "ads", "aa01"),
    (2, "social", "aa01"),
    (3, None, "bb02"),
    (4, "ads", "bb02"),
    (5, "ads", None),
    (6, "social", "dd04"),
]


def make_response(
    response_id: int,
    kind: str,
    day: str,
    entries: Iterable[tuple] = (),
    totals=None,
    **overrides,
) -> dict:
    """Build a valid API response for app 1. Each entry holds dimension values followed by a list of metrics."""
    key = "id" if kind == "web" else "name"
    data = [
        {"dimensions": [{key: value} for value in dimensions], "metrics": metrics}
        for *dimensions, metrics in entries
    ]
    return {
        "response_id": response_id,
        "app_id": 1,
        "kind": kind,
        "date_from": day,
        "date_to": day,
        "fetched_at": day,
        "http_status": 200,
        "body": json.dumps({"data": data, "totals": totals}),
        **overrides,
    }


def export_line(payment_id: str, **fields: str) -> str:
    """Build one data line of a sectioned payment export."""
    values = {
        "payment_id": payment_id,
        "amount": "349.00",
        "status": OK,
        "paid_at": "2025-05-01 10:00:00",
        **fields,
    }
    return ";".join(values.get(name, "") for name in PAYMENT_FIELDS)


def sectioned(
    *lines: str, totals: Sequence = (0, 0, 0, 0), header: str = ";".join(PAYMENT_HEADER)
) -> list[str]:
    """Return the lines of a sectioned export: a summary section followed by the payments."""
    summary_lines = [
        f"{key};{value}"
        for key, value in zip(["total", "sum", "total_refunds", "refund_sum"], totals)
    ]
    return [
        "Сводка;",
        "a;b;c;d;e",
        *summary_lines,
        "total_sum;0",
        "",
        "",
        "Оплаты;",
        header,
        *lines,
        "",
        "",
    ]


def flat(*lines: str) -> list[str]:
    """Return the lines of a flat export: a header followed by numbered data lines."""
    return [
        ";".join(["№", *PAYMENT_HEADER]),
        *(f"{number};{line}" for number, line in enumerate(lines, 1)),
    ]


def write_files(
    folder: Path, files: Mapping[str, Sequence[str]], line_end: str = "\n"
) -> str:
    """Write text files from a mapping of relative path to lines, and return the folder path."""
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def read_published_lines(
    spark: SparkSession, path: Path | str, subfolder: str = ""
) -> list[str]:
    """Read the lines of the latest published text output at ``path``."""
    folder = Path(
        VersionStore(spark, str(path)).latest().removeprefix("file:"), subfolder
    )
    return (
        b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, whether or not it has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Count the rows read from files or databases by all stages of ``job``. No other job may run concurrently."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.range(1, numPartitions=1).collect()
    first_job_id = context.dagScheduler().numTotalJobs()
    job()
    context.listenerBus().waitUntilEmpty()
    sentinel_job, *jobs = map(
        tracker.getJobInfo,
        range(first_job_id - 1, context.dagScheduler().numTotalJobs()),
    )
    # Spark evicts skipped stages first, then the oldest: if the sentinel's remain, so do all stages run after it.
    assert all(map(tracker.getStageInfo, sentinel_job.stageIds))
    stage_ids = {
        stage_id
        for job_info in jobs
        for stage_id in job_info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
