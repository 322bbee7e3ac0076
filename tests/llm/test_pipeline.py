import os
import shutil

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_columns_and_acts(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = corpus_pipeline.stored(stage(spark, docs, sf_dir), "test")
        assert out.columns == docs.columns, name
        docs = out
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[2] > sizes[0] / 2
    mixed = corpus_pipeline.mixed_documents(spark, docs, sf_dir)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert corpus_pipeline.packed_documents(spark, docs.limit(0), sf_dir).count() == 0


def test_empty_documents_pass_all_stages(spark, data_root, tmp_path):
    sf_dir = os.path.join(data_root, "sf0.001")
    for name in ("benchmark", "labels"):
        shutil.copy(f"{sf_dir}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{sf_dir}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
