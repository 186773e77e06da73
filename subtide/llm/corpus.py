"""Helpers for reading corpus tables and joining annotations back to their documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, length, xxhash64

from subtide.functions.columns import unique_column_name
from subtide.llm.id_sets import narrow_to
from subtide.operators.lookups import fits_broadcast
from subtide.sources.files import escape_glob
from subtide.sources.scratch import materialize

# Text passed to Python workers: always non-null, valid UTF-8.
SAFE_TEXT = "make_valid_utf8(coalesce(text, ''))"

# Count the words in ``text``, delimited by ASCII whitespace. Splitting on a single literal
# character is much faster than splitting on a regex.
_NORMALIZED_WHITESPACE_TEXT = reduce(
    lambda expr, code: f"replace({expr}, chr({code}), ' ')", range(9, 14), "text"
)
WORD_COUNT = f"CAST(coalesce(array_size(array_remove(split({_NORMALIZED_WHITESPACE_TEXT}, ' '), '')), 0) AS BIGINT)"

# The row key includes a text hash to disambiguate null or duplicate ids.
ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_EXPRS = ("doc_id", "xxhash64(text) AS text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory from ``data_dir`` on any file system."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``annotations``, which must have at most one row per ``ROW_KEY``, onto ``docs``.

    Annotation columns replace existing columns of the same name. If the annotations are small
    enough to broadcast, no text is shuffled. Otherwise text is shuffled only if used downstream,
    and an inner join first filters out documents whose id has no annotation.
    """
    annotation_cols = [name for name in annotations.columns if name not in ROW_KEY]
    annotations = materialize(annotations, "findings")
    if fits_broadcast(annotations):
        annotations = broadcast(annotations)
    elif how == "inner":
        docs = narrow_to(docs, annotations)
    # Precompute the hash; hashing in the join condition would shuffle the full text.
    hash_col = unique_column_name(docs, "own_text_hash")
    join_condition = (
        f"_doc.doc_id <=> _found.doc_id AND _doc.{hash_col} = _found.text_hash"
    )
    return (
        docs.drop(*annotation_cols)
        .withColumn(hash_col, xxhash64("text"))
        .alias("_doc")
        .join(annotations.alias("_found"), F.expr(join_condition), how)
        .select("_doc.*", *(f"_found.{name}" for name in annotation_cols))
        .drop(hash_col)
    )


def replace_text(docs: DataFrame, new_text_col: str, columns: list[str]) -> DataFrame:
    """Replace ``text`` wherever ``new_text_col`` is not null, keeping only ``columns``.

    If ``n_chars`` is included, it is updated to the length of the new text.
    """
    updates = {"text": coalesce(new_text_col, "text")}
    if "n_chars" in columns:
        data_type = docs.schema["n_chars"].dataType
        updates["n_chars"] = coalesce(length(new_text_col).cast(data_type), "n_chars")
    extra_cols = [name for name in docs.columns if name not in columns]
    return docs.withColumns(updates).drop(*extra_cols)
