import os
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import token_lexicon


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = Random(1)
    letters = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 1200), rng.randrange(0x2000, 0x3100), rng.randrange(0x10000, 0x1FFFF)]))
    return ["", "  ", "aaaaaaaaaaaaa", "Hello wörld's <|endoftext|>x 12 ΣΑΣ İ ab \x1c b\x85c ...!!<|startoftext|>", "<|ENDOFTEXT|>", "é ½ ² ª 漢字 😀😀 'S 'll'VE",
            "ab" * 30_000 + "\n\nx", "_-_ a_b 1a2", *["".join(letters() for _ in range(40)) for _ in range(400)]]


def test_documents_as_the_library_encodes_them(spark, tokenizer_file):
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_file(tokenizer_file)
    rows = token_lexicon.encode_documents(docs, tokenizer_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, texts[r.doc_id]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert token_lexicon.encode_documents(docs.limit(0), tokenizer_file).count() == 0


def test_automaton_is_minimal_and_numbers_its_words():
    words = sorted({w.encode() for w in "a tap taps top tops tip tips stop stops tapping topping stopping".split()})
    arcs, ends, state = token_lexicon.minimal_automaton(words)
    follow = {(s, b): (t, n) for s, b, t, n in arcs.tolist()}
    for place, word in enumerate(words):
        at, total = state, 0
        for byte in word:
            at, output = follow[at, byte]
            total += output
        assert ends[at] and total == place
    endings = lambda prefix: frozenset(w[len(prefix):] for w in words if w.startswith(prefix))
    assert len(ends) == len({endings(w[:k]) for w in words for k in range(len(w) + 1)})


def test_lexicon_counts_the_words_of_every_document(spark):
    name = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", name, F.when(F.col("id") % 5 > 0, "Often")).alias("text"))
    found = token_lexicon.frequent_words(docs)
    assert found[0] == "often" and len(found) == 25_001
    assert token_lexicon.frequent_words(docs, 2) == ["often", "a"]
