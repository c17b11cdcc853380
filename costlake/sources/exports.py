"""Parse and validate line-item exports: CSV files whose headers may differ.

Throughout this module, ``files`` matches ``schema.EXPORT_FILES`` and has one row per file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    array_union,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from costlake.functions.dates import single_day_window_date
from costlake.functions.text import is_integer, parse_as, parse_date, parse_number
from costlake.operators.lineage import add_lineage
from costlake.schema import ARRIVAL, EXPORT_ITEMS, ITEM_COLUMNS, STRING
from costlake.sources.csv_files import explode_records, is_csv


def get_complete_records(files: DataFrame) -> DataFrame:
    """Return CSV records whose field count matches their header, with values left as strings."""
    records = explode_records(files.filter(is_csv(col("file_name"))))
    return records.filter(size("fields") == size("header"))


def conform_records(files: DataFrame) -> DataFrame:
    """Conform every CSV record to the 41 typed item columns and add validation results.

    Fields are matched by header name. Missing, empty and invalid values become null, and
    ``invalid_values`` counts the invalid ones. ``reason`` is null for a valid record, otherwise the
    first applicable of ``field_count``, ``bad_value`` and ``no_cost_date``. ``column_name`` and
    ``bad_text`` identify the leftmost invalid value. Invalid records keep their raw ``fields``.
    """
    header_positions = transform(
        lit([column.header for column in ITEM_COLUMNS]),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    records = explode_records(
        files.filter(is_csv(col("file_name"))), per_file={"places": header_positions}
    )

    positions = {
        column.name: col("places")[index] for index, column in enumerate(ITEM_COLUMNS)
    }
    raw_values = {name: get("fields", position) for name, position in positions.items()}
    typed_columns = [column for column in ITEM_COLUMNS if column.kind != STRING]
    invalid_positions = array(
        *(
            when(raw_values[name].isNotNull() & isnull(name), positions[name])
            for _, name, _ in typed_columns
        )
    )
    is_complete = size("fields") == size("header")
    first_invalid_position = when(is_complete, array_min("flaws"))
    cost_date = coalesce(
        "usage_date", single_day_window_date(col("window_start"), col("window_end"))
    )
    reason = (
        when(~is_complete, "field_count")
        .when(size("flaws") > 0, "bad_value")
        .when(cost_date.isNull(), "no_cost_date")
    )
    string_values = {
        name: raw_values[name] for _, name, dtype in ITEM_COLUMNS if dtype == STRING
    }
    return (
        records.withColumns(
            {
                name: parse_as(raw_values[name], dtype)
                for _, name, dtype in typed_columns
            }
        )
        .withColumns({**string_values, "flaws": array_compact(invalid_positions)})
        .withColumns(
            {
                "invalid_values": size("flaws"),
                "cost_date": cost_date,
                "reason": reason,
                "column_name": get("header", first_invalid_position),
                "bad_text": get("fields", first_invalid_position),
                "field_count": size("fields"),
                "fields": when(reason.isNotNull(), col("fields")),
            }
        )
        .drop("header", "places", "flaws")
    )


def get_valid_items(conformed: DataFrame) -> DataFrame:
    """Return valid records with lineage columns, in the schema of the export items table."""
    valid_records = conformed.filter("reason IS NULL").withColumn(
        ARRIVAL, struct("file_id", "record_no")
    )
    with_lineage = add_lineage(
        valid_records, col("scope_id"), col("cost_date"), col("landed_at")
    )
    return with_lineage.select(*EXPORT_ITEMS.columns)


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Compare exports with the declared schema, counting files per column and inferred type.

    A column's ``inferred_type`` in a file is the narrowest of ``empty``, ``integer``, ``double``,
    ``date`` and ``string`` that fits all its values in complete records, or ``absent`` for a
    declared column missing from the header. ``declared_type`` is null for unknown columns.
    """
    integer_bit = 1
    number_bit = 2
    date_bit = 4
    string_bit = 8

    def infer_type_bit(text: Column) -> Column:
        return (
            when(text.isNull(), 0)
            .when(is_integer(text), integer_bit)
            .when(parse_number(text).isNotNull(), number_bit)
            .when(parse_date(text).isNotNull(), date_bit)
            .otherwise(string_bit)
        )

    type_mask = col("seen")
    inferred_type = (
        when(type_mask.isNull(), "absent")
        .when(type_mask == 0, "empty")
        .when(type_mask == integer_bit, "integer")
        .when(type_mask.isin(number_bit, integer_bit | number_bit), "double")
        .when(type_mask == date_bit, "date")
        .otherwise("string")
    )
    declared_types = map_from_arrays(
        lit([column.header for column in ITEM_COLUMNS]),
        lit([column.kind.simpleString() for column in ITEM_COLUMNS]),
    )
    types_per_file = (
        get_complete_records(files)
        .select("file_id", inline(arrays_zip("header", "fields")).alias("name", "text"))
        .groupBy("file_id", "name")
        .agg(bit_or(infer_type_bit(col("text"))).alias("seen"))
        # The collected list has one entry per header name, regardless of the file's record count.
        .groupBy("file_id")
        .agg(map_from_entries(collect_list(struct("name", "seen"))).alias("kinds"))
    )
    column_names = array_union(map_keys("kinds"), map_keys(declared_types))
    return (
        types_per_file.select(
            "file_id", "kinds", explode(column_names).alias("column_name")
        )
        .withColumn("seen", try_element_at("kinds", "column_name"))
        .groupBy(
            "column_name",
            inferred_type.alias("inferred_type"),
            try_element_at(declared_types, "column_name").alias("declared_type"),
        )
        .agg(
            count("*").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
    )
