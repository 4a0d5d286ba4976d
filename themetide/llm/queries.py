"""Entry points, ``query(spark, folder)``, that run each corpus operator on a folder of tables with default settings.

Where the result can be expressed in plain SQL, an equivalent DuckDB query follows the function, and the tests compare
their outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_replace, sha2, size

from themetide.llm import byte_bpe
from themetide.llm.chat import format_threads
from themetide.llm.corpus import Corpus, held_out
from themetide.llm.decontamination import summarise_contamination, find_leaks
from themetide.llm.exact_dedup import find_exact_duplicates
from themetide.llm.language_model import fit_ngram_model
from themetide.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from themetide.llm.near_dedup import find_near_duplicates
from themetide.llm.quality import fit_text_classifier, score_quality
from themetide.llm.toxicity import fit_toxicity
from themetide.llm.url_filter import Rule, classify_urls

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Hold out one document in five to evaluate the classifiers, and one in ten for the language model.
_LABEL_FOLDS, _TEXT_FOLDS = 5, 10

_HIDDEN_HTML_PATTERN = (
    r"(?is)<(script|style|head|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)


def _load_training_labels(corpus: Corpus, name: str) -> DataFrame:
    return corpus.labels(name).where(~held_out(_LABEL_FOLDS))


def _with_prediction(scores: DataFrame) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    other_columns = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id",
        held_out(_LABEL_FOLDS).alias("held_out"),
        "score",
        predicted,
        *other_columns
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.from_ranks(
        byte_bpe.vocabulary_path(VOCABULARY_FILE, tokenizer_dir)
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        Corpus(spark, folder).table("documents"), keep="largest", digests=True
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates into connected components, linking texts with shingle Jaccard similarity >= 0.75."""
    return find_near_duplicates(Corpus(spark, folder).table("documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good, using its source as the host and its language as the path."""
    corpus = Corpus(spark, folder)
    docs = corpus.table("documents")
    labels = _load_training_labels(corpus, "quality")
    classifier = fit_text_classifier(docs, labels)
    return _with_prediction(
        score_quality(docs, classifier, labels, host=col("source"), path=col("lang"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's probability and perplexity under a trigram model trained on 90% of the documents."""
    docs = Corpus(spark, folder).table("documents")
    scores = fit_ngram_model(docs.where(~held_out(_TEXT_FOLDS))).score(docs)
    return scores.select(
        "doc_id", held_out(_TEXT_FOLDS).alias("held_out"), *scores.columns[1:]
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML transcripts in reply order, with quotes removed."""
    return format_threads(Corpus(spark, folder).table("conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being toxic, with the labelled examples that support the score."""
    corpus = Corpus(spark, folder)
    docs = corpus.table("documents")
    return _with_prediction(
        fit_toxicity(docs, _load_training_labels(corpus, "toxic")).score(docs)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL. Pages are unlabelled, so the quality classifier provides pseudo-labels."""
    corpus = Corpus(spark, folder)
    pages = corpus.table("pages")
    html_with_newlines = regexp_replace(
        regexp_replace("html", _HIDDEN_HTML_PATTERN, ""),
        r"(?i)<(?:p|br|div|h\d|li)\b[^<>]*>",
        "\n",
    )
    page_texts = pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace(html_with_newlines, "<[^<>]*>", "").alias("text"),
    )
    scored = fit_text_classifier(
        corpus.table("documents"), corpus.labels("quality")
    ).judge(page_texts)
    return classify_urls(
        pages,
        scored.select("doc_id", col("log_odds") < 0).toDF("page_id", "bad"),
        URL_RULES,
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    docs = Corpus(spark, folder).table("documents")
    tokens = byte_bpe.encode(
        docs, load_default_vocabulary(), offsets=False, decoded=True
    )
    return tokens.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines also found in a document with a smaller id. Return line counts and a digest of the remaining text."""
    docs = Corpus(spark, folder).table("documents")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report contamination per document: whether it contains benchmark items, how many, and how closely they match."""
    corpus = Corpus(spark, folder)
    docs = corpus.table("documents")
    return summarise_contamination(docs, find_leaks(docs, corpus.table("benchmark")))
