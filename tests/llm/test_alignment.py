"""Token alignment against both tokenizers run on whole texts, on small made-up rows."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cardiokit.llm import alignment, queries

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                         for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "the mat", None, "", " ", "  two  spaces  ", "tab\tand\n \nlines \n",
         "naïve Zürich 東京 🙂 é", "a b 　 c", "▁ piece", "<|endoftext|> <s> </s>", "don't x1y2 !!! ...", "ﬁ ½ ​",
         "word" * 3000, "é" * 500, "x " * 2000, "\x00 \x1c \x85 end"]


def whole_text(text: str) -> tuple | None:
    """Counts, linked pairs and groups of one text, tokenised at once."""
    a_model = Tokenizer.from_file(BYTE_FILE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    letters = alignment.byte_letters()
    a = [(k, bytes(letters[c] for c in a_model.id_to_token(k))) for k in a_model.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(b_model.id_to_piece(k)[3:5], 16)]) if b_model.is_byte(k)
          else b_model.id_to_piece(k).replace("▁", " ").encode()) for k in b_model.encode(text)]
    if not text or any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in (a, b)):
        return None
    at_a, at_b = ([i for i, (_, t) in enumerate(tokens) for _ in t] for tokens in (a, b))
    links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(at_a, at_b))]
    cuts = [k for k in range(1, len(at_a) + 1) if k == len(at_a) or (at_a[k] != at_a[k - 1] and at_b[k] != at_b[k - 1])]
    groups = ["|".join(",".join(str(tokens[i][0]) for i in dict.fromkeys(at[low:high]))
                       for tokens, at in ((a, at_a), (b, at_b))) for low, high in zip([0, *cuts], cuts)]
    return len(a), len(b), len(cuts), links, ";".join(groups)


def expected(texts: list[str | None]) -> list[tuple]:
    found = [whole_text(text or "") for text in texts]
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    return [(*f[:3], len(f[3]), sum(counts[p] == most[p[0]] for p in f[3]), sum(counts[p] for p in f[3]), f[4])
            if f else (0, 0, 0, 0, 0, 0, "") for f in found]


def test_documents_are_aligned_as_whole_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, pairs string, copies string")
    truth = dict(enumerate(expected(TEXTS)))
    assert sum(n > 0 for n, *_ in truth.values()) >= 12
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, BYTE_FILE, PIECE_FILE).collect()}
    assert found == truth
    monkeypatch.setattr(alignment, "PAIRS_IN_BLOCK", 40)
    assert {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, BYTE_FILE, PIECE_FILE).collect()} == truth
    assert alignment.align_documents(docs.where("false"), BYTE_FILE, PIECE_FILE).count() == 0


def test_words_may_be_forgotten():
    aligner = alignment.Aligner(BYTE_FILE, PIECE_FILE)
    whole = aligner.texts(["one two three", "two three four"])
    aligner.letters = alignment.LETTERS_HELD + 1
    assert aligner.texts(["one two three", "two three four"]) == whole and 0 < aligner.letters < 100


def test_whole_table_of_documents(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.aligned_documents(spark, str(tmp_path)).collect()}
    assert found == {i: (*row[:6], row[6] and hashlib.sha256(row[6].encode()).hexdigest())
                     for i, row in enumerate(expected(TEXTS))}
