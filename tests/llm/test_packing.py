import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from orbweave.llm.packing import WordEncoder, pack
from tests.llm.corpora import prose


def test_pieces_hold_each_id_once_in_full_sequences(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(4)
    # made up for the test: punctuation, contractions, rare white space, combining marks, missing and empty texts
    texts = ["It's  ME, they'll\x1cgo!\x1f!", "É é é ﬁ ΑΣ ΑΣ.", None, "", " x y\x85z 漢字 12 345", " ".join(prose(rng, 2500))]
    texts += [" ".join(prose(rng, rng.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(6)
    pieces = pack(docs, definition, end_id=2, window=128).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
        assert len(ids) == p.length and p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += ids
        assert p.doc_tokens > p.start
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled))) and all(filled[s] == 128 for s in range(len(filled) - 1))


def test_no_rows(spark):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    assert pack(spark.createDataFrame([], "doc_id long, text string"), definition, end_id=2).count() == 0


def test_plain_words_need_the_model_only():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer, encoder = Tokenizer.from_str(definition), WordEncoder(definition)
    # made up for the test: accents, apostrophes, marks, digits, a decomposed letter, other scripts
    words = ["plain", "words,", "éßñöÿ.", "µª", "It's", "can't.", "a.b", "...", "x..", "12.", "É", "e\u0301te", "ŝi", "漢字.", "<|endoftext|>", ".", "ΑΣ,"]
    tokenizer.encode_special_tokens = True
    for word in words:
        assert np.frombuffer(encoder.encode([word])[0], encoder.dtype).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word
    encoder._known._encode = None
    assert encoder.encode(["garden, später. gärten"]) == [np.array(tokenizer.encode("garden, später. gärten").ids, encoder.dtype).tobytes()]
