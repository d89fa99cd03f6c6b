"""The corpus pipeline on a small corpus."""

import corpus_pipeline
from tests.llm.rows import corpus, empty


def test_stages_pass_documents_on(spark, tmp_path):
    docs, rows = corpus(spark, 4, 200)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r.doc_id for r in packed} <= {r[0] for r in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == empty(spark).columns


def test_every_stage_acts_on_its_documents(spark, tmp_path):
    docs, rows = corpus(spark, 4, 200)
    texts = {row[0]: row[1] or "" for row in rows}
    near = texts[600].replace(" ", " changed ", 1)  # of the long text
    docs = docs.unionByName(spark.createDataFrame([(601, near, "en", "a", 7, "x")], docs.schema))
    texts[601] = near
    kept = [set(texts)]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({row.doc_id for row in docs.collect()})
    assert kept[0] - kept[1] >= {i for i, text in texts.items() if not text.strip()}
    distinct = {"".join(texts[i].split()) for i in kept[1]}
    assert len(kept[2]) == len(distinct) < len(kept[1]) and {"".join(texts[i].split()) for i in kept[2]} == distinct
    assert len(kept[3] & {600, 601}) == 1 and len(kept[2] & {600, 601}) == 2
    mixed = stage_of("source mixing")(spark, docs, str(tmp_path))
    packed = stage_of("packing")(spark, mixed, str(tmp_path))
    count = lambda found: sum(len((row.text or "").encode().split()) for row in found.collect())
    assert count(mixed) == packed.agg({"words": "sum"}).first()[0] > 0


def stage_of(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_pipeline_without_documents(spark, tmp_path):
    empty(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
