"""The layouts of the export files, and the parsing of their lines into typed records.

Everything here starts from a table of lines (``file_name``, ``line_no``, ``kind``, ``app_id``, ``exported_on``,
``line``). Each file's header says where its columns are; the rest is done line by line, so neither the number of
files nor their length matters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import (
    parse_any_iso_time,
    parse_russian_date,
    parse_timestamp,
)
from subtally.functions.numbers import (
    MONEY,
    parse_decimal,
    parse_integer,
    parse_percent,
    parse_spaced_count,
)
from subtally.functions.text import if_filled, normalize_text, split_fields
from subtally.operators.merge import union_by_name
from subtally.sources.quoting import merge_multiline_records
from subtally.sources.tables import PAYMENT_FIELDS
from subtally.workspace import materialize

FieldParser = Callable[[str], Column]

# Where a record came from, and the order in which later exports override earlier ones.
LINEAGE_COLUMNS = ("file_name", "line_no")
ARRIVAL_ORDER = ("exported_on", *LINEAGE_COLUMNS)

# The kind of a file that fits no layout.
UNKNOWN = "unknown"
# The kind of a file that has left its folder, or has no lines any more.
DELETED_KIND = "gone"
UNEXPECTED_HEADER = "unexpected_header"

_HEADER_COLUMNS = ("file_name", "kind", "width", "places", "aligned", "faulty")
_MAX_FILES_IN_ERROR = 20

# The column captions of a payment export, in the order of PAYMENT_FIELDS.
PAYMENT_HEADER = (
    "ID платежа",
    "Сумма",
    "Статус",
    "Дата",
    "ID пакета",
    "Пакет",
    "ID пользователя",
    "E-mail оплаты",
    "Девайс оплаты",
    "Причина отказа",
    "Возврат",
    "Сумма возврата",
    "ID подписки",
    "Платформа",
    "Приложение",
    "Тип платежа",
    "Промо",
)

# The column captions of an install log, which also name its fields.
INSTALL_HEADER = ("tracker_name", "profile_id")

# The column captions of a store-page export, in short and as the store words them for all countries.
STORE_HEADER = (
    "Date",
    "Посетители",
    "Установки",
    "Конверсия",
    "Медиана аналогов",
    "Аналоги 25",
    "Аналоги 75",
    "Заметки",
)
_LONG_STORE_HEADER = (
    "Date",
    "Посетители страницы приложения: Все страны или регионы",
    "Установки со страницы приложения: Все страны или регионы",
    "Коэффициент конверсии страницы приложения: Все страны или регионы",
    "Коэффициент конверсии страницы приложения: Медианное значение среди аналогов (Все страны или регионы)",
    "Коэффициент конверсии страницы приложения: 25-й процентиль (Все страны или регионы)",
    "Коэффициент конверсии страницы приложения: 75-й процентиль (Все страны или регионы)",
    "Примечания",
)

_PARSERS: Mapping[str, FieldParser] = {
    "string": if_filled,
    "bigint": parse_integer,
    "int": lambda text: parse_integer(text, "int"),
    MONEY: parse_decimal,
    "timestamp_ntz": parse_timestamp,
}
_PAYMENT_PARSERS = {name: _PARSERS[kind] for name, kind in PAYMENT_FIELDS.items()}


class UnexpectedHeaderError(ValueError):
    """Some files fit no layout, or have missing, repeated or unknown captions."""


@dataclass(frozen=True, eq=False)
class Layout:
    """One kind of export file.

    ``fields`` names the fields in their usual order, each with the reader that types it, and each of ``headers``
    words their captions. A file is of this kind if its header has the caption of the field ``telling``. Captions match
    whatever their case and surrounding spaces.

    If the layout is ``positional`` and no known caption is out of its usual place, a line of the usual width is read
    by position, however damaged the header is otherwise. Any other line must have the header's width, and each field
    is read from the first column with its caption, or is null. A line whose ``required`` field is empty is rejected.

    With ``fixed_width``, only lines of the usual width are accepted, and a header of another width places no field.

    A ``variant`` names readers that give other records for the same lines than the usual ones do.
    """

    kind: str
    separator: str
    header_line: int
    fields: Mapping[str, FieldParser]
    headers: Sequence[Sequence[str]]
    telling: str
    required: str | None = None
    positional: bool = True
    variant: str | None = None
    fixed_width: bool = False

    def with_any_iso_time(self) -> Layout:
        """The same layout, reading also times such as a bare date or one with fractional seconds."""
        readers = {
            name: parse_any_iso_time if read is parse_timestamp else read
            for name, read in self.fields.items()
        }
        return (
            self
            if readers == self.fields
            else replace(self, fields=readers, variant="any_iso_time")
        )

    def rejoin(self, lines: DataFrame) -> DataFrame:
        """The lines, with each record of this kind whose quoted fields hold line breaks as one."""
        is_data = (F.col("kind") == self.kind) & (F.col("line_no") > self.header_line)
        return lines.filter(~is_data).unionByName(
            merge_multiline_records(lines.filter(is_data), self.separator)
        )

    @cached_property
    def is_header(self) -> Column:
        """Whether a line shows that its file is of this kind."""
        named = self.fields_named(self.captions(F.col("line")))
        return (F.col("line_no") == self.header_line) & F.array_contains(
            named, self.telling
        )

    def captions(self, header: Column) -> Column:
        """The captions of a header line. Where a positional layout has none, they are all blank."""
        stand_in = F.lit(
            self.separator * (len(self.fields) - 1) if self.positional else None
        ).cast("string")
        return split_fields(
            F.coalesce(F.nullif(header, F.lit("")), stand_in), self.separator
        )

    def fields_named(self, captions: Column) -> Column:
        """The field that each caption names, or null."""
        known = {
            caption.lower(): name
            for header in self.headers
            for caption, name in zip(header, self.fields)
        }
        lookup = F.map_from_arrays(F.lit(list(known)), F.lit(list(known.values())))
        return F.transform(
            captions,
            lambda caption: F.try_element_at(lookup, _normalize_header_name(caption)),
        )

    def places(self, named: Column) -> Column:
        """Each field's column, from 0 and -1 for none, given the fields that a header's captions name."""
        usual = F.lit(list(self.fields))
        return F.transform(
            usual,
            lambda name: F.coalesce(F.array_position(named, name).cast("int"), F.lit(0))
            - 1,
        )

    def aligned(self, named: Column) -> Column:
        """Whether lines of the usual width are read by position under such a header."""
        usual = F.lit(list(self.fields))
        in_place = F.zip_with(
            named,
            usual,
            lambda name, expected: name.isNull() | name.eqNullSafe(expected),
        )
        return F.lit(self.positional) & F.array_min(in_place)

    def missing_captions(self, named: Column) -> Column:
        """The usual captions of the fields that a header does not name."""
        usual = F.map_from_arrays(
            F.lit(list(self.fields)), F.lit(list(self.headers[0]))
        )
        return F.map_values(
            F.map_filter(
                usual, lambda name, _: ~F.array_contains(named, name).eqNullSafe(True)
            )
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """The lines of this kind as text fields, with ``is_data`` and the ``reason`` to reject them.

        The lines must come from :func:`with_headers`.
        """
        if self.fixed_width:
            width = F.lit(len(self.fields))
            lines = lines.withColumns(
                {
                    "aligned": F.col("aligned") | (F.col("width") != width),
                    "width": width,
                }
            )
        fields = (
            f"get(cells, get(columns, {usual})) AS {name}"
            for usual, name in enumerate(self.fields)
        )
        by_position = f"(aligned <=> true AND size(cells) = {len(self.fields)})"
        is_data = f"(line_no > {self.header_line} AND line != '')"
        incomplete = (
            f"WHEN coalesce({self.required}, '') = '' THEN 'no_{self.required}'"
            if self.required
            else ""
        )
        reason = f"""
            CASE WHEN line_no = {self.header_line} AND faulty THEN '{UNEXPECTED_HEADER}'
                 WHEN NOT {is_data} THEN NULL
                 WHEN faulty AND width IS NULL THEN 'no_header'
                 WHEN size(cells) != coalesce(width, {len(self.fields)}) AND NOT {by_position} THEN 'wrong_width'
                 {incomplete} END"""
        cut = lines.filter(F.col("kind") == self.kind).select("*", self._cells)
        usual_places = f"sequence(0, {len(self.fields) - 1})"
        cut = cut.selectExpr(
            "*",
            f"if(places IS NULL OR {by_position}, {usual_places}, places) AS columns",
        )
        return cut.selectExpr("*", *fields).selectExpr(
            "*", f"{is_data} AS is_data", f"{reason} AS reason"
        )

    @cached_property
    def _cells(self) -> Column:
        return _evaluate_once(split_fields("line", self.separator)).alias("cells")

    @cached_property
    def typed_fields(self) -> tuple[Column, ...]:
        """The fields of a split line with their types. Unreadable values are null and keep their row."""
        return tuple(read(name).alias(name) for name, read in self.fields.items())

    def records(self, lines: DataFrame, *also: str) -> DataFrame:
        """The accepted lines of this kind as typed records, with their origin, their export date and ``also``."""
        return ParsedLines.of(with_header_metadata(lines, [self]), [self]).records(
            self, *also
        )


SECTIONED_PAYMENTS = Layout(
    "payments_sectioned",
    ";",
    11,
    _PAYMENT_PARSERS,
    [PAYMENT_HEADER],
    "payment_id",
    "payment_id",
    positional=False,
)
# For the jobs that total or merge payments, which must not lose any to a damaged header.
SECTIONED_BY_POSITION = replace(SECTIONED_PAYMENTS, positional=True)
FLAT_PAYMENTS = Layout(
    "payments_flat",
    ";",
    1,
    {"row_no": parse_integer, **_PAYMENT_PARSERS},
    [("№", *PAYMENT_HEADER)],
    telling="payment_id",
    required="payment_id",
)
INSTALL_LOG = Layout(
    "installs",
    ",",
    1,
    dict.fromkeys(INSTALL_HEADER, if_filled),
    [INSTALL_HEADER],
    "profile_id",
)
STORE_PAGE = Layout(
    "store_page",
    ",",
    1,
    {
        "date": parse_russian_date,
        "visitors": parse_spaced_count,
        "installs": parse_spaced_count,
        "conversion": parse_percent,
        "peer_median": parse_percent,
        "peer_p25": parse_percent,
        "peer_p75": parse_percent,
        "notes": if_filled,
    },
    [STORE_HEADER, _LONG_STORE_HEADER],
    telling="date",
)
PAYMENT_LAYOUTS = (FLAT_PAYMENTS, SECTIONED_BY_POSITION)
FIXED_WIDTH_PAYMENTS = tuple(
    replace(layout, fixed_width=True) for layout in PAYMENT_LAYOUTS
)
# In the order in which they are tried on a file.
LAYOUTS = {
    layout.kind: layout
    for layout in (FLAT_PAYMENTS, SECTIONED_PAYMENTS, INSTALL_LOG, STORE_PAGE)
}


def _normalize_header_name(caption: Column) -> Column:
    return normalize_text(F.replace(caption, F.lit("\N{BYTE ORDER MARK}")))


def _evaluate_once(value: Column) -> Column:
    """As a generator's output, a value is not computed again for each expression or filter that uses it."""
    return F.explode(F.array(value))


def apply_lenient_parsing(
    lines: DataFrame,
    layouts: Sequence[Layout],
    any_iso_time: bool = False,
    quoted_breaks: bool = False,
) -> tuple[DataFrame, list[Layout]]:
    """The lines and layouts to parse, for exports that stray from the usual form.

    ``any_iso_time`` also reads times such as a bare date or one with fractional seconds, and ``quoted_breaks`` quoted
    fields that hold line breaks. The second costs a shuffle of the lines.
    """
    if quoted_breaks:
        lines = reduce(lambda rows, layout: layout.rejoin(rows), layouts, lines)
    return lines, [
        layout.with_any_iso_time() if any_iso_time else layout for layout in layouts
    ]


def build_tombstone_lines(names: DataFrame) -> DataFrame:
    """An empty line of the kind ``GONE`` for each ``file_name``; loading it withdraws the rows of that name."""
    about_file = (
        f"'{DELETED_KIND}' AS kind",
        "bigint(NULL) AS app_id",
        "date(NULL) AS exported_on",
    )
    return names.selectExpr("file_name", "1L AS line_no", *about_file, "'' AS line")


def detect_file_kinds(lines: DataFrame) -> DataFrame:
    """The lines with the ``kind`` that each file's header shows, whatever kind they had."""
    fitting = (
        F.when(layout.is_header, rank) for rank, layout in enumerate(LAYOUTS.values())
    )
    headers = lines.filter(
        F.col("line_no").isin(*{layout.header_line for layout in LAYOUTS.values()})
    )
    kinds = headers.groupBy("file_name").agg(
        F.get(F.lit(list(LAYOUTS)), F.min(F.coalesce(*fitting))).alias("kind")
    )
    return (
        lines.drop("kind")
        .join(materialize(kinds), "file_name", "left")
        .fillna({"kind": UNKNOWN})
    )


def describe_files(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """A row per file of these layouts or of none: its ``kind``, latest ``exported_on``, ``digest`` and header.

    The digest stands for all numbered lines. Of the header, the row holds its ``width``, the ``places`` of the
    fields, whether it is ``aligned`` with the usual one, and its missing, repeated and unknown captions. A file is
    ``faulty`` if it has any such caption or fits no layout, and ``regular`` if all is as usual.
    """
    header, captions, named, findings = _build_header_expressions(*layouts)
    faults = (
        f"size({fault}_captions) > 0" for fault in ("missing", "repeated", "unknown")
    )
    faulty = " OR ".join([f"kind = '{UNKNOWN}'", *faults])
    return (
        lines.filter(F.col("kind").isin(UNKNOWN, *(layout.kind for layout in layouts)))
        .select(
            "*",
            F.expr("xxhash64(line_no, line) AS high"),
            F.expr("xxhash64(~line_no, line) AS low"),
            header,
        )
        .groupBy("file_name", "kind")
        .agg(
            F.expr("max(exported_on) AS exported_on"),
            F.expr(
                "concat_ws('-', count(*), hex(bit_xor(high)), hex(bit_xor(low))) AS digest"
            ),
            F.expr("max(header) AS header"),
        )
        .select("*", captions)
        .select("*", named)
        .select("*", *findings)
        .selectExpr(
            "* EXCEPT (header, captions, named)",
            f"{faulty} AS faulty",
            f"NOT ({faulty}) AND places = array_sort(places) AS regular",
        )
    )


@lru_cache
def _build_header_expressions(
    *layouts: Layout,
) -> tuple[Column, Column, Column, tuple[Column, ...]]:
    """A file's ``header``, its ``captions``, the fields ``named`` by them and the findings, each from the last."""

    def by_kind(value: Callable[[Layout], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("kind") == layout.kind, value(layout)) for layout in layouts)
        )

    return (
        by_kind(
            lambda layout: F.when(F.col("line_no") == layout.header_line, F.col("line"))
        ).alias("header"),
        _evaluate_once(by_kind(lambda layout: layout.captions(F.col("header")))).alias(
            "captions"
        ),
        _evaluate_once(
            by_kind(lambda layout: layout.fields_named(F.col("captions")))
        ).alias("named"),
        (
            F.expr("array_size(named) AS width"),
            by_kind(lambda layout: layout.places(F.col("named"))).alias("places"),
            by_kind(lambda layout: layout.aligned(F.col("named"))).alias("aligned"),
            by_kind(lambda layout: layout.missing_captions(F.col("named"))).alias(
                "missing_captions"
            ),
            F.expr(
                "filter(captions, (caption, at) -> array_position(named, named[at]) <= at) AS repeated_captions"
            ),
            F.expr(
                "filter(captions, (caption, at) -> named[at] IS NULL) AS unknown_captions"
            ),
        ),
    )


def enforce_header_width(files: DataFrame) -> DataFrame:
    """The rows of :func:`describe_files`, such that only lines as wide as their header are accepted."""
    return files.withColumn("aligned", F.expr("aligned AND width = size(places)"))


def validate_headers(files: DataFrame) -> None:
    """Fail, naming files, if any of :func:`describe_files` is faulty; columns may be in any order."""
    wrong = files.filter("faulty").select("file_name")
    if names := [
        row.file_name for row in wrong.orderBy("file_name").take(_MAX_FILES_IN_ERROR)
    ]:
        raise UnexpectedHeaderError(
            f"{wrong.count()} files have an unexpected header, such as {', '.join(names)}"
        )


def with_header_metadata(
    lines: DataFrame, layouts: Sequence[Layout], strict: bool = False
) -> DataFrame:
    """The lines with what their header says; with ``strict``, a faulty file is an error.

    Only the irregular files are joined, and their number is known by then, so the lines are rarely shuffled.
    """
    irregular = materialize(
        describe_files(lines, layouts).filter("NOT regular").select(*_HEADER_COLUMNS)
    )
    if strict:
        validate_headers(irregular)
    return lines.join(irregular, ["file_name", "kind"], "left")


def join_file_metadata(lines: DataFrame, files: DataFrame) -> DataFrame:
    """As :func:`with_headers`, but only the lines of these rows of :func:`describe_files`."""
    return lines.join(files.select(*_HEADER_COLUMNS), ["file_name", "kind"])


def is_valid_record() -> Column:
    """Whether a split line is a record."""
    return F.col("is_data") & F.isnull("reason")


@dataclass(frozen=True)
class ParsedLines:
    """Records and rejected lines in one table, so that a job that wants both splits each line once."""

    rows: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, layouts: Sequence[Layout], keep_text: bool = False
    ) -> ParsedLines:
        """Parse lines that come with their headers; those of files that fit no layout are rejected.

        The text of an accepted line is dropped, unless ``keep_text``.
        """
        text = F.when(F.isnotnull("reason") | F.lit(keep_text), F.col("line")).alias(
            "line"
        )
        common = [*LINEAGE_COLUMNS, "kind", "app_id", "exported_on", "reason", text]
        parts = [
            layout.split(lines)
            .filter(f"is_data OR (line_no = {layout.header_line} AND faulty)")
            .select(*common, *layout.typed_fields)
            for layout in layouts
        ]
        unknown = lines.filter((F.col("kind") == UNKNOWN) & (F.col("line") != ""))
        return cls(
            union_by_name(
                [
                    *parts,
                    unknown.withColumn("reason", F.lit("unknown_layout")).select(
                        *common
                    ),
                ]
            )
        )

    def stored(self) -> ParsedLines:
        """The same, computed now."""
        return ParsedLines(materialize(self.rows))

    def rejected(self) -> DataFrame:
        """The data lines and headers that cannot be trusted, each with its ``reason``."""
        return self.rows.filter("reason IS NOT NULL").select(
            *LINEAGE_COLUMNS, "kind", "reason", "line"
        )

    def records(self, layout: Layout, *also: str) -> DataFrame:
        """The records of one layout, with their origin, their export date and ``also``."""
        return self._accepted(layout).select(
            *LINEAGE_COLUMNS, *also, *layout.fields, "exported_on"
        )

    def payments(self) -> DataFrame:
        """The records of payment exports of either layout, in one shape."""
        return self._accepted(*PAYMENT_LAYOUTS).select(
            *LINEAGE_COLUMNS, *PAYMENT_FIELDS, "exported_on"
        )

    def installs(self) -> DataFrame:
        """Install logs as an installs table. They hold no times, so ``install_seq`` is the order of arrival."""
        return self._accepted(INSTALL_LOG).select(
            F.struct(*ARRIVAL_ORDER).alias("install_seq"), *INSTALL_LOG.fields
        )

    def counts(self) -> DataFrame:
        """The numbers of ``accepted`` and ``rejected`` data lines of each file that has any."""
        return self.rows.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")).alias("accepted"),
            F.count_if(F.col("reason") != UNEXPECTED_HEADER).alias("rejected"),
        )

    def _accepted(self, *layouts: Layout) -> DataFrame:
        return self.rows.filter(
            F.isnull("reason")
            & F.col("kind").isin(*(layout.kind for layout in layouts))
        )
