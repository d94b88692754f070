"""The stages from raw documents to training text. All texts are made up."""

import corpus_pipeline


def test_copies_with_short_lines_leave_no_fragment(spark, documents):
    text = "Contents\nthe quick brown fox jumps over the lazy dog\n\nRead more"
    left = corpus_pipeline.remove_repeated_lines(spark, documents([(1, text), (2, text), (3, text), (4, "Read more")]), "")
    assert [(r.doc_id, r.text) for r in left.collect()] == [(1, text)]
