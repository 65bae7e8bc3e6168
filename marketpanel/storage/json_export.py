"""Export marts as typed JSON records for consumers that don't read Parquet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from marketpanel.operators.reshape import normalize_names
from marketpanel.operators.windows import date_ordered_window
from marketpanel.quality.checks import ContractViolation, require_columns
from marketpanel.schemas import DATE, MARKET, Table
from marketpanel.session import task_function


def to_json_records(mart: DataFrame, table: Table) -> DataFrame:
    """Return the key columns and each row serialized as a JSON ``record``, including null fields.

    The mart must match the declared schema. A null key or a non-finite number, which JSON can't
    represent, fails the job so that invalid records never reach a consumer.
    """
    mart = normalize_names(mart)
    require_columns(mart.columns, table.columns)
    actual_types = dict(mart.dtypes)
    type_mismatches = [
        name for name, dtype in table.columns.items() if actual_types[name] != dtype
    ]
    if type_mismatches:
        raise ContractViolation(
            f"{table.name} has columns of another type: {', '.join(type_mismatches)}"
        )
    double_columns = (
        name for name, dtype in table.columns.items() if dtype == "double"
    )
    error_conditions = [
        *(f"`{key}` IS NULL" for key in table.keys),
        *(f"abs(`{name}`) >= double('Infinity')" for name in double_columns),
    ]
    record = to_json(struct(*table.columns), {"ignoreNullFields": "false"})
    error_expr = raise_error(concat(lit(f"invalid {table.name} record: "), record))
    validated_record = when(expr(" OR ".join(error_conditions)), error_expr).otherwise(
        record
    )
    return mart.select(*table.keys, validated_record.alias("record"))


def export_json(
    mart: DataFrame, table: Table, folder: str, gzipped: bool = False
) -> DataFrame:
    """Write JSON Lines to a new folder, grouped by market and sorted by date.

    Returns the lines read back from the folder, in a ``record`` column.
    """
    series_keys = (key for key in table.keys if key != DATE)
    sorted_mart = mart.repartition(*series_keys).sortWithinPartitions(*table.keys)
    records = to_json_records(sorted_mart, table).select("record")
    records.write.text(folder, compression="gzip" if gzipped else None)
    return mart.sparkSession.read.text(folder).toDF("record")


@task_function
def _add_market_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a 1-based ``position`` within each run of consecutive rows for the same market."""
    last_market, last_position = None, 0
    for batch in filter(len, batches):
        market_ids = batch["market_id"].to_numpy()
        row_indices = np.arange(len(batch))
        is_run_start = np.append(True, market_ids[1:] != market_ids[:-1])
        run_starts = np.maximum.accumulate(np.where(is_run_start, row_indices, 0))
        offset = last_position if market_ids[0] == last_market else 0
        positions = row_indices - run_starts + 1 + offset * (run_starts == 0)
        last_market = market_ids[-1]
        last_position = positions[-1]
        yield batch.append_column("position", pa.array(positions, pa.int32()))


def numbered_records(lines: DataFrame, gzipped: bool) -> DataFrame:
    """Add the key columns and per-market ``position`` to the lines from :func:`export_json`.

    Each market is written to a single file, and gzip isn't splittable, so one task reads the whole
    file in order. Gzipped lines can therefore be numbered without a shuffle.
    """
    key_schema = f"market_id bigint, {DATE} date"
    keyed = lines.withColumn("key", from_json("record", key_schema)).select(
        "key.*", "record"
    )
    if gzipped:
        return keyed.mapInArrow(
            _add_market_positions, f"{key_schema}, record string, position int"
        )
    return keyed.withColumn("position", row_number().over(date_ordered_window(MARKET)))
