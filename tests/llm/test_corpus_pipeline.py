"""The corpus pipeline end to end, on prepared documents and on tables with odd rows."""

import corpus_pipeline
from tollgate.llm.pieces import SPACE
from tollgate.sources.tables import read_table


def test_each_stage_takes_effect(spark, tmp_path, sf001):
    source = read_table(spark, sf001, "documents")
    item = read_table(spark, sf001, "benchmark").first().text
    base = [tuple(r) for r in source.where("doc_id % 5 = 1 and length(text) > 3000").limit(40).collect()]
    text = base[0][1]
    planted = [(9001, text, "en", "s", 1), (9002, text.upper(), None, "s", 1), (9003, text + " end", "en", "s", 1),
               (9004, f"{base[1][1][:900]} {item} {base[2][1][:900]}", "en", "s", 1), (9005, "12345 -- !!", None, "s", 1),
               (9006, None, "en", "s", 1), (None, base[3][1] + SPACE, None, None, None), base[5]]
    docs = spark.createDataFrame(base + planted, source.schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, sf001, "benchmark").write.parquet(str(tmp_path / "benchmark.parquet"))
    left, sizes = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, left, str(tmp_path)).write.parquet(str(tmp_path / name))
        left = spark.read.parquet(str(tmp_path / name))
        assert left.columns == source.columns
        sizes.append(left.count())
    assert sizes == sorted(sizes, reverse=True)
    ids = {r.doc_id for r in left.collect()}
    assert not ids & {9001, 9002, 9003, 9004, 9005, 9006} and base[0][0] in ids
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} == ids and result.where("not restored").count() == 0


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 100
