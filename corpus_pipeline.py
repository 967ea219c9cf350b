"""The corpus pipeline: documents become token ids of a clean, deduplicated and weighted mix.

Each stage takes (spark, docs, root) and returns the documents it keeps, with the same columns; the last
one returns tokens. Between stages the documents are written as Parquet and read again, so that a stage
that fails can start from what the one before it left. Rows are documents, repeated ones too, until near
duplicates go; other columns are carried along, whatever their names. No documents give no documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.llm.language import identify_languages, learn_dictionaries
from bondline.llm.mixing import mixed_documents
from bondline.llm.ngram_join import similar_documents
from bondline.llm.pieces import encode_documents, model_path
from bondline.llm.secrets import mask_secrets
from bondline.llm.tables import read_table, stored


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is certain; a missing ``lang`` is filled in. Those without text go."""
    found = "language" + "_" * max(map(len, docs.columns))  # a name that no column of docs has
    sure = identify_languages(docs, learn_dictionaries(docs), name=found).where(f"{found}.accepted")
    return sure.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group that shares 80 % of its 5-word n-grams."""
    first = similar_documents(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars``, if there, counts the new text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources in their target shares: parts of documents left out, others repeated."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids (doc_id, chunk, ids)."""
    return encode_documents(docs, model_path())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_distinct),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
