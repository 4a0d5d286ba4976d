"""Text corpus tables and the document selection helpers shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from themetide.errors import InvalidSettingError, MissingInput
from themetide.sources.frames import broadcast_if_small
from themetide.sources.scratch import materialize_iteration
from themetide.sources.versions import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


@dataclass(frozen=True)
class Corpus:
    """A read-only directory that stores each table as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        if not Folder(self.spark, self.folder).exists(f"{name}.parquet"):
            raise MissingInput(f"There is no {name}.parquet in {self.folder}.")
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id`` and the given column of the labels table, aliased to ``label``."""
        return self.table("labels").select("doc_id", col(label_col).alias("label"))


def require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidSettingError(message)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitised non-null ``text`` and ``extra_cols``, dropping rows with a null id."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text"), *extra_cols
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``rejected``, preserving all columns."""
    ids = broadcast_if_small(
        materialize_iteration(rejected.select("doc_id").distinct())
    )
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti").where(
        col("doc_id").isNotNull()
    )


def held_out(n_folds: int) -> Column:
    """Return a predicate for the one fold of ``n_folds`` held out from training. It depends only on ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents uniformly by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null labels are ignored. If a document has multiple labels, the highest is used.
    """
    doc_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    doc_labels = materialize_iteration(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter to a slight oversample so that the exact limit never sorts many more rows than it returns.
    fraction = (1.1 * max_examples + 1000) / max(doc_labels.count(), 1)
    sampled = (
        doc_labels.where(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return select_texts(docs).join(broadcast(sampled), "doc_id")
