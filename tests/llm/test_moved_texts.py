"""Texts are moved between tasks only where they are needed, and packed."""

import pyarrow as pa
from pyspark.sql import functions as F

from bondline.llm.ngram_join import only_near
from bondline.llm.quality import packed_rows, unpacked


def test_texts_without_a_near_one_are_dropped_where_they_are_read(spark):
    docs = spark.range(-20_000, 20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    near = docs.where("doc_id % 40 = 0").select("doc_id")
    kept = only_near(docs, near)
    assert kept.columns == docs.columns
    assert kept.join(near, "doc_id").count() == near.count() == 1000
    assert kept.count() < 1000 + 40_000 / 8
    assert only_near(docs, near.limit(0)).count() == 0


def test_packed_rows_come_back_whole_and_take_less_room(spark):
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.substring(F.sha2((F.col("id") * i % 97).cast("string"), 256), 1, 6)))
    docs = spark.range(0, 3000, numPartitions=3).select("id", F.when(F.col("id") % 10 > 0, words).alias("text"))
    parts = packed_rows(docs).toArrow()
    rows = pa.Table.from_batches(list(unpacked(parts))).sort_by("id")
    assert rows.to_pylist() == [r.asDict() for r in docs.orderBy("id").collect()]
    assert len(set(parts["part"].to_pylist())) == len(parts) == 3
    assert 2 * sum(len(p) for p in parts["rows"].to_pylist()) < docs.agg(F.sum(F.length("text"))).first()[0]
