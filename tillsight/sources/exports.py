"""Ingestion of daily export files with varying column order and count, and possibly malformed lines.

``lines`` has ``file_name``, ``line_no`` and ``line_text``; line 1 of a file is its header. Each line
is parsed independently against its file's header, so a file of any size is distributed across all tasks.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import NO_DISCOUNT
from tillsight.functions.encoding import text_or_default, to_pence
from tillsight.functions.parsing import (
    csv_fields,
    parse_digits,
    parse_price,
    parse_time,
)
from tillsight.operators.frames import broadcast_if_small, skew_aware_join
from tillsight.session import checkpoint_dataframe
from tillsight.sources.increments import AppendTable


@dataclass(frozen=True)
class ExportFormat:
    """The file name prefix and required header columns of an export type.

    ``fields`` maps each header name to an output column and a parser that returns null for invalid input.
    With ``extra_counters``, additional columns are allowed and collected in a map column of that name.
    """

    prefix: str
    fields: Mapping[str, tuple[str, Callable[[Column], Column]]]
    extra_counters: bool = False

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields.values()] + [
            "extra_counters"
        ] * self.extra_counters


def _parse_id(text: Column) -> Column:
    return parse_digits(text, "bigint")


def _parse_counter(text: Column) -> Column:
    return parse_digits(text, "int")


PURCHASE_EXPORTS = ExportFormat(
    "purchases_",
    {
        "customerId": ("customer_id", _parse_id),
        "productId": ("product_id", _parse_id),
        "purchasePrice": ("price_pence", lambda text: to_pence(parse_price(text))),
        "discountType": (
            "discount_type",
            lambda text: text_or_default(text, NO_DISCOUNT),
        ),
        "date": ("purchased_at", parse_time),
    },
)
VIEW_EXPORTS = ExportFormat(
    "views_",
    {
        "customerId": ("customer_id", _parse_id),
        "productId": ("product_id", _parse_id),
        "date": ("viewed_at", parse_time),
        "viewOnly": ("view_only", _parse_counter),
        "imageZoom": ("image_zoom", _parse_counter),
    },
    extra_counters=True,
)


def parse_exports(lines: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Parse every line of the format's files and assign a ``status`` of 'header', 'good' or 'rejected'.

    Valid lines have the format's columns. Header and rejected lines keep their raw text, and rejected
    lines record the validation failure in ``reason``.
    """
    lines = lines.filter(F.col("file_name").startswith(export_format.prefix))
    layouts = _parse_header_layouts(lines, export_format)
    fields = F.col("fields")
    split_lines = lines.join(layouts, "file_name", "left").withColumn(
        "fields", csv_fields(F.col("line_text"))
    )
    parsed_cols = {
        name: parse(F.get(fields, F.col(f"{name}_index")))
        for name, parse in export_format.fields.values()
    }
    if export_format.extra_counters:
        split_lines = split_lines.withColumn("counters", _parse_extra_counters())
        counter_values = F.map_values("counters")
        parsed_cols["extra_counters"] = F.when(
            F.forall(counter_values, F.isnotnull), F.col("counters")
        )
    reason = (
        F.when(F.isnull("width"), "no valid header")
        .when(F.col("line_no") == 1, F.lit(None))
        .when(fields.isNull(), "broken quotes")
        .when(F.size(fields) != F.col("width"), "wrong number of fields")
    )
    for name in parsed_cols:
        reason = reason.when(F.isnull(name), f"bad {name}")
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.col("line_no") == 1, "header")
        .otherwise("good")
    )
    return (
        split_lines.withColumns(parsed_cols)
        .withColumn("reason", reason)
        .withColumn("status", status)
        .withColumn("line_text", F.when(F.col("status") != "good", F.col("line_text")))
        .select(
            "file_name",
            "line_no",
            *export_format.columns,
            "line_text",
            "reason",
            "status",
        )
    )


class LoadedExports:
    """Persisted rows and rejected lines from all ingested files of one export format."""

    def __init__(self, spark: SparkSession, path: str, export_format: ExportFormat):
        self._table = AppendTable(spark, path)
        self._export = export_format

    def load(self, lines: DataFrame) -> None:
        """Parse the files that have not been loaded yet and append them in a single write."""
        if self._table.append_count():
            lines = skew_aware_join(lines, self.file_names(), "file_name", "left_anti")
            if lines.filter(
                F.col("file_name").startswith(self._export.prefix)
            ).isEmpty():
                return
        self._table.append(parse_exports(lines, self._export), partition_by=["status"])

    def rows(self) -> DataFrame:
        return self._with_status("good").select("file_name", *self._export.columns)

    def rejected(self) -> DataFrame:
        return self._with_status("rejected").select(
            "file_name", "line_no", "line_text", "reason"
        )

    def file_names(self) -> DataFrame:
        """Return the loaded file names. Every file has a header or rejected line, so the 'good' partition is skipped."""
        return (
            self._with_status("header")
            .union(self._with_status("rejected"))
            .select("file_name")
            .distinct()
        )

    def _with_status(self, status: str) -> DataFrame:
        return self._table.read_partition("status", status)


def format_counters(counters: Column) -> Column:
    """Format a map of counters as semicolon-separated ``name=number`` entries, sorted by name."""
    entries = F.array_sort(F.map_entries(counters))
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
        ),
        ";",
    )


def _parse_header_layouts(lines: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Return the column count (``width``), field indices and ``extra`` columns of each file with a valid header."""
    header = F.col("header")
    required_names = F.lit(list(export_format.fields))

    def index_of(header_name: Column | str) -> Column:
        return F.array_position(header, header_name).cast("int") - 1

    has_required_cols = F.size(F.array_except(required_names, header)) == 0
    has_valid_names = (
        F.size(F.array_distinct(header)) == F.size(header)
    ) & ~F.array_contains(header, "")
    has_valid_width = F.lit(export_format.extra_counters) | (
        F.size(header) == len(export_format.fields)
    )
    extra_cols = F.transform(
        F.array_except(header, required_names),
        lambda header_name: F.struct(header_name, index_of(header_name)),
    )
    layouts = (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", csv_fields(F.col("line_text")).alias("header"))
        .filter(has_required_cols & has_valid_names & has_valid_width)
        .select(
            "file_name",
            F.size(header).alias("width"),
            *(
                index_of(header_name).alias(f"{name}_index")
                for header_name, (name, _) in export_format.fields.items()
            ),
            extra_cols.cast("array<struct<title: string, index: int>>").alias("extra"),
        )
    )
    return broadcast_if_small(checkpoint_dataframe(layouts))


def _parse_extra_counters() -> Column:
    """Parse a line's non-empty extra counters into a map keyed by header name. Non-numeric values become null."""

    def get_raw_value(column: Column) -> Column:
        return F.get("fields", column["index"])

    non_empty_cols = F.filter("extra", lambda column: get_raw_value(column) != "")
    entries = F.transform(
        non_empty_cols,
        lambda column: F.struct(column["title"], _parse_counter(get_raw_value(column))),
    )
    return F.map_from_entries(entries)
