"""Entry points that run each operator on the corpus tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import neighbours, packing, pii
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.jaccard import find_jaccard_components
from tallyhouse.llm.line_dedup import remove_duplicate_chunks
from tallyhouse.llm.quality import classify_quality
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from tallyhouse.llm.warc_captures import assemble_captures, resolve_revisits
from tallyhouse.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from tallyhouse.plans.workspace import new_work_dir

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and the removed line count."""
    return remove_duplicate_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model trained on the corpus."""
    scored = classify_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "quality_score", "keep")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other vectors for each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_forest(vectors), queries, k=20
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and report how each page is stored."""
    warc_dir = new_work_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, warc_dir, payloads=False))
    )
    resolved_response = F.coalesce("original.response", "response")

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("bigint")

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "target_uri",
        F.col("request.start_line").alias("request_line"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a SHA-256 digest of its pattern matches."""
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERNS],
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token IDs."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces using the production tokenizer and sequence length."""
    return tokenize_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        packing.CAPACITY,
        END_OF_DOCUMENT_ID,
    )
