"""The corpus operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.llm import byte_bpe, exact_dedup, html_text, language_id, line_dedup, ngram_join, packing, ranked_search, token_counts, url_filter, vector_search, warc
from panelops.llm.tables import read_table, tokenizer_file
from panelops.session import fresh_folder


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from fitting."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = fresh_folder(spark, "page-archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and its component of near copies."""
    return ngram_join.linked_documents(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents: the first line it repeats, exactly or nearly, and whether it stays."""
    return line_dedup.mark_lines(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by a language model of the URLs that they decide."""
    return url_filter.judge(read_table(spark, folder, "pages"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
