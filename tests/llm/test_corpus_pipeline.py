import os

import numpy as np

from barloom.llm.byte_bpe import Vocabulary, default_ranks
from corpus_pipeline import STAGES, run


def test_all_stages_over_a_small_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = run(spark, folder)
    assert done.columns == [*docs.columns, "token_ids"] and len(STAGES) == 5
    rows = done.collect()
    assert 0.3 * docs.count() < len(rows) == len({r.doc_id for r in rows}) == len({r.text for r in rows})
    with open(default_ranks(), "rb") as file:
        tokens = Vocabulary(file.read()).tokens
    for row in rows[:20]:
        assert b"".join(tokens[i] for i in np.frombuffer(row.token_ids, "<u4").tolist()).decode() == row.text
