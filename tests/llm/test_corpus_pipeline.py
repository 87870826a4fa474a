"""Stages of the corpus pipeline."""
from corpus_pipeline import remove_repeated_lines


def test_copies_leave_no_fragment_and_short_lines_of_their_own_stay(spark):
    # Texts made up for this test.
    text = "The lantern stood by the harbour wall all winter.\nHaanth.\nNobody remembered who had lit it first."
    poem = "\n".join(f"short line {i}" for i in range(20))
    rows = [(1, text, 0), (2, text, 0), (3, f"{poem}\nThe lantern stood by the harbour wall all winter.", 0), (4, "Haanth.", 0), (5, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = remove_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept.collect()} == {
        1: (text, len(text)), 3: (poem, len(poem)), 4: ("Haanth.", 7), 5: (None, None)}
