"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

Where an operator outputs text or token ids, the query returns digests so runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termwatch.functions import named
from termwatch.llm.decontamination import flag_contaminated
from termwatch.llm.documents import assign_fold_by_id
from termwatch.llm.html_extraction import ContentModel
from termwatch.llm.language_id import LanguageModel
from termwatch.llm.line_dedup import drop_repeated_lines
from termwatch.llm.packing import pack_documents, explode_pieces
from termwatch.llm.sentence_dedup import drop_repeated_passages
from termwatch.llm.simhash import find_near_duplicate_groups
from termwatch.llm.suffix_dedup import remove_repeated_bytes
from termwatch.llm.toxicity import ToxicityModel
from termwatch.llm.vector_search import VectorIndex, quantize

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
LINE_DEDUP_PARAMS = {"min_length": 20, "min_documents": 3, "keep_last": True}
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 2}

# Reference implementations of two of the queries, in DuckDB SQL.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ids' CRC-32."""
    documents = read_table(spark, folder, "documents")
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    sequences = pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return explode_pieces(sequences).drop("ids")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the item."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(documents, benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "item_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text using a model trained on the pages with article markup."""
    pages = read_table(spark, folder, "pages")
    extracted = ContentModel.fit_to_markup(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", *named(n_chars="bigint(length(text))")
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner-product matches for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=256)
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of its remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, folder, "documents"), **LINE_DEDUP_PARAMS
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", *named(kept_sha256="sha2(text, 256)")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), **NEAR_DEDUP_PARAMS
    )
    hex_fingerprint = named(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')")
    return groups.select("doc_id", *hex_fingerprint, "component_id")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 50+ bytes and return per-document removal counts and an output digest."""
    summary_cols = named(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    deduplicated = remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_length=50
    )
    return deduplicated.select("doc_id", "n_bytes", *summary_cols)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = assign_fold_by_id(5) == 0
    scored = ToxicityModel.fit(documents, labels.filter(~held_out)).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the sentence spans that occur earlier in the corpus."""
    deduplicated = drop_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_removed_sentences", "n_removed_chars", "text"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = assign_fold_by_id(3) == 1
    predictions = LanguageModel.fit(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_ambiguous"
    )
