"""End-to-end pipeline tests on a corpus with injected defects. The toxic term is made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shelfspark.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_dataframe, generate_text


def write_corpus_inputs(spark, data_dir, docs, labels, items) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    item = generate_text(rng, 30)
    texts = {i: generate_text(rng, 80, 300) for i in range(300)}
    toxic_ids = set(range(0, 300, 5))
    duplicate_ids = {301, 302, 9002, 9003}
    contaminated_ids = {11, 303}
    texts |= {doc_id: f"{texts[doc_id]} blargsnorf" for doc_id in toxic_ids}
    texts |= {
        301: texts[1],
        302: texts[2].upper(),
        11: f"{texts[11]} {item}",
        303: item,
    }
    rows = [
        (doc_id, text, "en", f"source {doc_id % 3}") for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    output_columns = (
        "score",
        "toxic",
        "fingerprint",
        "contaminated",
        "size",
        "repeats",
        "epoch",
    )
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(output_columns, F.lit("mine"))
    )
    labels = [(i, int(i in toxic_ids)) for i in range(250)]
    data_dir = write_corpus_inputs(spark, tmp_path, docs, labels, [(1, item)])

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), columnar=True))
    ids = [
        {doc_id for (doc_id,) in collect_rows(df.select("doc_id"))} for df in results
    ]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        toxic_ids,
        duplicate_ids,
        contaminated_ids,
    ]
    for result in results[1:-1]:
        assert result.dtypes == docs.dtypes and set(collect_rows(result)) <= set(
            collect_rows(docs)
        )

    mixed, sharded = results[-2:]
    counts = dict(collect_rows(mixed.groupBy("source").count()))
    # Source "a" from the edge-case rows sorts first, so these three get weights 2, 3 and 1.
    assert [round(counts[f"source {n}"] / counts["source 2"]) for n in range(3)] == [
        2,
        3,
        1,
    ]
    assert sharded.select("shard", "slot").distinct().count() == mixed.count()
    assert sharded.select("shard").distinct().count() == 24
    assert set(collect_rows(sharded.drop("_size", "shard", "slot"))) == set(
        collect_rows(mixed)
    )


def test_very_long_text_is_preserved(spark, tmp_path):
    text = generate_text(random.Random(1), 150_000)
    docs = documents(spark, [(1, text, "en", "a")])
    data_dir = write_corpus_inputs(
        spark, tmp_path, docs, [(1, 0)], [(1, "not a part of that text")]
    )
    assert collect_rows(
        corpus_pipeline.run(spark, data_dir).select("text", "slot")
    ) == [(text, 0)]


def test_empty_input_produces_no_shards(spark, tmp_path):
    data_dir = write_corpus_inputs(spark, tmp_path, documents(spark, []), [], [])
    sharded = corpus_pipeline.run(spark, data_dir)
    assert sharded.count() == 0 and sharded.columns[-2:] == ["shard", "slot"]
