"""Count the type conversion outcomes of each numeric column across all inbox records."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labourscope.functions import cells
from labourscope.functions.text import string_array_literal
from labourscope.functions.weighted import alias_expressions, total
from labourscope.operators.typed_rows import INBOX_FORMAT
from labourscope.schemas import BIGINT, STRING, Dataset, fields
from labourscope.sources.csv_cells import Cells, map_cells, header_positions
from labourscope.sources.csv_files import read_blocks

OUTCOMES = ("absent", "missing", "parsed", "overflowed", "unparsed")

_OUTCOME_COUNTS_SCHEMA = StructType(
    fields(STRING, "column_name outcome text") + fields(BIGINT, "cells")
)


def _classify_cells(raw_values: pa.Array, data_type: pa.DataType) -> pa.Array:
    conditions = {"missing": cells.to_text(raw_values).is_null()}
    if pa.types.is_floating(data_type):
        conditions["parsed"] = cells.to_amount(raw_values).is_valid()
    else:
        conditions["parsed"] = cells.to_integer(raw_values, data_type).is_valid()
        conditions["overflowed"] = cells.overflows(raw_values, data_type)
    return pc.case_when(pc.make_struct(*conditions.values()), *conditions, "unparsed")


def _count_outcomes(
    schema: pa.Schema, blocks: pa.RecordBatch, written: Cells
) -> list[pa.Array]:
    """Count cells per column and distinct raw value, plus one `absent` count per column."""
    record_counts = pc.list_value_length(blocks["records"]).to_numpy()
    outcome_counts = []
    for index, (field, column) in enumerate(zip(schema, written)):
        in_header = np.repeat(
            pc.list_element(blocks["positions"], index).to_numpy() >= 0, record_counts
        )
        raw_values, counts = column.filter(in_header).value_counts().flatten()
        raw_values = raw_values.dictionary_decode()
        outcome_counts += [
            [
                pa.repeat(field.name, len(raw_values)),
                _classify_cells(raw_values, field.type),
                raw_values,
                counts,
            ],
            [
                pa.array([value])
                for value in (field.name, "absent", "", np.sum(~in_header))
            ],
        ]
    return [pa.concat_arrays(chunks) for chunks in zip(*outcome_counts)]


def summarize_cell_outcomes(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the `OUTCOMES` counts and the most frequent unparsed value per numeric column."""
    numeric_schema = StructType(
        [field for field in dataset.schema if field.dataType != STRING]
    )
    blocks = read_blocks(files_df, INBOX_FORMAT).where("records IS NOT NULL")
    count_outcomes = partial(_count_outcomes, to_arrow_schema(numeric_schema))
    counts_df = (
        map_cells(
            blocks,
            header_positions(numeric_schema.names),
            _OUTCOME_COUNTS_SCHEMA,
            count_outcomes,
        )
        .groupBy(
            "column_name",
            "outcome",
            expr("IF(outcome = 'unparsed', text, NULL) AS text"),
        )
        .agg(*alias_expressions(cells="sum(cells)"))
        .groupBy("column_name")
        .agg(
            *alias_expressions(
                **{name: total(f"outcome = '{name}'", "cells") for name in OUTCOMES}
            ),
            *alias_expressions(
                top_unparsed="min_by(text, (-cells, text)) FILTER (WHERE text IS NOT NULL)"
            ),
        )
    )
    return (
        files_df.sparkSession.sql(f"SELECT '{dataset.folder}' AS dataset")
        .withColumn("column_name", explode(string_array_literal(numeric_schema.names)))
        .join(counts_df, "column_name", "left")
        .fillna(0)
        .select("dataset", "column_name", *OUTCOMES, "top_unparsed")
    )
