"""The whole pipeline on a small corpus: what goes, what stays, and that packed ids are the remaining texts.

All texts are made up for the tests.
"""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus import WORD_BPE, prose


def test_pipeline_keeps_clean_texts_whole(spark, scratch_dir):
    clean = {i: " ".join(prose(f"clean {i}", 120)) for i in range(60)}
    toxic = {i: " ".join(prose(f"toxic {i}", 80) + ["vurk", "zolth", "grimp"] * 3) for i in range(100, 140)}  # invented insults
    shared = prose("shared", 60)
    odd = [
        (200, clean[3]), (201, clean[4] + " one more word"),  # a copy and a near copy
        (202, " ".join(prose("first", 90) + shared)), (203, " ".join(prose("second", 90) + shared)),
        (5, clean[5]),  # a repeated row
        (204, None), (205, ""), (206, "too short"), (207, "# # #\n" * 40),
    ]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in [*clean.items(), *toxic.items(), *odd]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    expected = [*clean.items(), (5, clean[5]), (202, odd[2][1]), (203, " ".join(prose("second", 90)))]
    library = Tokenizer.from_file(WORD_BPE)
    want = sorted((i, [*library.encode(t, add_special_tokens=False).ids, 2]) for i, t in expected)
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    got = sorted((p.doc_id, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces)
    assert got == want  # every text fits one piece
