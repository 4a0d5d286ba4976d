"""From raw documents to training tokens: drop toxic texts, exact and near copies and benchmark leaks, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Filter stages preserve the input schema. Every stage treats null text as an empty
string, drops rows with a null ``doc_id``, and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from themetide.llm import byte_bpe
from themetide.llm.corpus import Corpus
from themetide.llm.decontamination import drop_contaminated
from themetide.llm.exact_dedup import drop_exact_duplicates
from themetide.llm.near_dedup import drop_near_duplicates
from themetide.llm.queries import load_default_vocabulary
from themetide.llm.toxicity import drop_toxic, fit_toxicity
from themetide.session import start_session
from themetide.sources.scratch import materialize_iteration


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop IDs with text flagged by a toxicity model fit on the corpus labels. Flags nothing without toxic examples."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.table("documents"), corpus.labels("toxic"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest ID. Also applies to identical rows and empty texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows for the smallest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop IDs with text that contains a benchmark item. Flags nothing if the benchmark is empty."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text``."""
    tokens = byte_bpe.encode(
        docs, load_default_vocabulary(), offsets=False, decoded=True
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return tokens.select(
        "doc_id", "token_ids", n_tokens, col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet in shared storage."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize_iteration(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(start_session("corpus-pipeline"), options.corpus).write.parquet(options.output)
