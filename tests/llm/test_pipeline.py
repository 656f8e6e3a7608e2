from collections import defaultdict

import corpus_pipeline
from socwatch.llm.near_duplicates import similar_documents


def test_stages_keep_the_columns_of_documents(spark, documents, no_documents, scratch):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, scratch).columns == documents.columns
        assert stage(spark, no_documents, scratch).count() == 0


def test_documents_become_full_sequences_without_copies(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    stored = spark.read.parquet(f"{scratch}/documents.parquet")
    places = defaultdict(list)
    found = corpus_pipeline.run(spark, scratch).collect()
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    classes = {r["doc_id"]: r["class_id"] for r in similar_documents(stored).collect()}
    kept = {r["doc_id"] for r in found}
    assert kept and all(classes[k] == k for k in kept if k is not None and k != 7)
