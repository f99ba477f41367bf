import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from corescope.llm.pieces import MARKER, MODEL_FILE, Vocabulary, decode, encode
from corescope.llm.textbytes import slices


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def reference(vocabulary):
    """The same pieces and log scores in the library's own unigram model."""
    model = model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for number, piece in enumerate(model.pieces):
        piece.score = vocabulary.scores[number]
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


TEXTS = [
    "", " ", "a", "The quick  brown   fox\njumps over\tthe lazy dog.", " leading and trailing  ", "Ünïcödé straße ñandú 漢字かな 🦊🦊",
    "x" * 3000, "\n\n\n", "a▁b", "\u0000\u0001 control", "é combining", "1234567890 " * 500, "‍﻿",
]


def encoded(vocabulary, texts):
    (_, data, offsets), = slices([pa.record_batch({"text": pa.array(texts)})], size=1 << 40)
    ids, begins = vocabulary.encode(data, offsets)
    return [ids[a:b] for a, b in zip(begins, begins[1:])]


def test_scores_match_the_library(vocabulary, reference):
    rng = random.Random(4)
    words = [w for t in TEXTS for w in t.split(" ")] + ["tion", "ing", "erheit", "qué", "été"]
    texts = [t for t in TEXTS if MARKER not in t] + ["".join(rng.choice(words)[:20] + rng.choice(["", " ", " "]) for _ in range(40)).replace(MARKER, "") for _ in range(200)]
    same = 0
    for text, ids in zip(texts, encoded(vocabulary, texts)):
        want = reference.encode(text)
        same += list(ids) == want
        assert vocabulary.scores[ids].sum() == pytest.approx(vocabulary.scores[want].sum(), abs=1e-3), text[:50]
    assert same > 0.9 * len(texts)  # the rest are other cuts of the same score


def test_round_trip(vocabulary):
    rng = random.Random(5)
    texts = TEXTS + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF), rng.randrange(0x1F300, 0x1F600)])) for _ in range(99)) for _ in range(99)]
    assert [vocabulary.decode(ids) for ids in encoded(vocabulary, texts)] == texts


def test_small_vocabulary_against_all_cuts():
    pieces = {0: MARKER, 1: "a", 2: "b", 3: "ab", 4: MARKER + "a", 5: "ba", 6: "aba"}
    scores = {0: -2.0, 1: -3.0, 2: -3.1, 3: -4.0, 4: -4.5, 5: -3.9, 6: -7.5}
    vocabulary = Vocabulary.build(pieces, scores, list(range(7, 263)), 263)

    def best(text):
        options = [0.0] if not text else [scores[n] + best(text[len(p.replace(MARKER, " ")) :]) for n, p in pieces.items() if text.startswith(p.replace(MARKER, " "))]
        return max(options)

    rng = random.Random(6)
    texts = ["".join(rng.choice("ab ") for _ in range(rng.randrange(1, 10))) for _ in range(200)]
    for text, ids in zip(texts, encoded(vocabulary, texts)):
        assert np.sum(vocabulary.scores[ids]) == pytest.approx(best(" " + text))


def test_all_rows(spark, vocabulary):
    rows = [(i, t, "p") for i, t in enumerate(TEXTS)] + [(None, None, None), (3, TEXTS[3], "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = decode(encode(docs, vocabulary), vocabulary).collect()
    assert sorted(map(str, got)) == sorted(map(str, encode(docs, vocabulary, restore=True).collect()))
    assert sorted(str((r.doc_id, r.text)) for r in got) == sorted(str(r[:2]) for r in rows)
    assert all((r.pieces is None) == (r.text is None) for r in got)
    assert encode(docs.limit(0), vocabulary).count() == 0
