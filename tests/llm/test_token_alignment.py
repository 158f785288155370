"""Aligned tokens against a walk over both token lists of each whole text."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import token_alignment

#: Invented texts with odd white space, marks of the vocabularies, and characters that neither knows whole.
TEXTS = [
    None, "", " ", "  ", "a", "a ", "a  ", " a", "\n", "a\n b", "a\n  b", " \n ", "x <|endoftext|> y", "<s> </s>", "▁ x", "I'm  n't ’s",
    "\x1c a\x1f b", "  x  y", "　 　x", "日本語 テスト  ok", "👩‍👩‍👧 x", "a" * 300, "ﬁ ½ Å Å x", "\x00 a", "\r\n \r\n x", "<0x41> b", "1 234  567 ", "a b", "a b",
]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected_rows(texts):
    a, b = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    letters, rows, counts = token_alignment.byte_letters(), [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[letter] for letter in a.id_to_token(i)) for i in ids_a]
        bytes_b = [token_alignment.Encoders.piece_bytes(b.id_to_piece(i)) for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            rows.append(((0, 0, 0, 0), "", []))
            continue
        links, groups, i, j, end_a, end_b, first = [], [], 0, 0, len(bytes_a[0]), len(bytes_b[0]), (0, 0)
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            one, other = end_a <= end_b, end_b <= end_a
            i, j = i + one, j + other
            if one and other:
                groups.append("|".join(",".join(map(str, ids)) for ids in (ids_a[first[0] : i], ids_b[first[1] : j])))
                first = i, j
            end_a += len(bytes_a[i]) if one and i < len(ids_a) else 0
            end_b += len(bytes_b[j]) if other and j < len(ids_b) else 0
        counts.update(set(links))
        rows.append(((len(ids_a), len(ids_b), len(groups), len(links)), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    highest = Counter()
    for (one, _), count in counts.items():
        highest[one] = max(highest[one], count)
    return [(*sizes, sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links), digest) for sizes, digest, links in rows]


def test_alignment_equals_a_walk_over_both_token_lists(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a long")
    found = sorted(token_alignment.align_tokenizers(docs, *paths()).collect())
    assert [tuple(row[1:]) for row in found] == expected_rows(TEXTS)


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    both = token_alignment.Encoders(*paths())
    texts = ["one two three four", "five six one", "two one seven", "four five"]
    digests = [both.align([text])[0]["groups_sha256"][0] for text in texts]
    assert digests == [row[-1] for row in expected_rows(texts)]


def test_no_documents_give_no_rows(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths()).count() == 0
