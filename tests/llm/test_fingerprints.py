import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_words, generate_text, shingles
from tests.support import executed_plan
from wardflow.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("n_words", [12, 60, 900])
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(
    frame, draw, n_words, bits
):
    pairs, exact_jaccard = [], []
    for _ in range(150):
        words = generate_words(draw, n_words)
        pairs.append(
            {
                "a": " ".join(words),
                "b": " ".join(
                    words[n_words // 4 :] + generate_words(draw, n_words // 4)
                ),
            }
        )
        shingles_a, shingles_b = (set(shingles(text)) for text in pairs[-1].values())
        exact_jaccard.append(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    fingerprinter = Fingerprinter(bits=bits)
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(col("a")), fingerprinter.fingerprint(col("b"))
    )

    errors = (
        np.ravel(frame(pairs, "a string, b string").select(similarity).collect())
        - exact_jaccard
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < (0.06 if bits == 8 else 0.1)


def test_fingerprints_handle_edge_case_texts(documents, draw):
    long_text = generate_text(draw, 200_000)
    texts = [
        None,
        "",
        " \n",
        "word",
        "WORD\t",
        "other",
        long_text,
        long_text,
        f"{long_text} {generate_text(draw, 200_000)}",
    ]
    docs = documents(texts)
    fingerprinter = Fingerprinter()
    fingerprinted_df = with_fingerprints(docs)
    similarity_to_word = fingerprinter.likeness(
        col("fingerprint"), fingerprinter.fingerprint(lit("word"))
    )
    fingerprints, similarities = zip(
        *fingerprinted_df.select(
            to_hex(col("fingerprint")), similarity_to_word
        ).collect()
    )

    assert fingerprinted_df.columns == [*docs.columns, "fingerprint"]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
    ]
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in fingerprints)
    assert (
        similarities == pytest.approx([0, 0, 0, 1, 1, 0, 0, 0, 0], abs=0.03)
        and min(similarities) >= 0
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = executed_plan(
        with_fingerprints(spark.range(9).select(col("id").cast("string").alias("text")))
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
