"""Links between two tokenizers' tokens equal those found by comparing all token ends."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from corpus_rows import odd_documents
from tokenizers import Tokenizer

from sentimill.llm.alignment import align_tokens, alignment_summary

FOLDER = os.environ["TOKENIZER_DIR"]


def tokens(text, a_model, b_model):
    """Ids and ends of both tokenizers' tokens, or none if a tokenizer changes the text."""
    spaced = (" " + text).encode()
    # Byte-level vocabularies write each byte as a printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    sides = []
    a_ids = a_model.encode(" " + text, add_special_tokens=False).ids
    sides.append([(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a_ids])
    b_ids = b_model.encode(text)
    sides.append([(i, bytes([int(p[1:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b_ids, map(b_model.id_to_piece, b_ids))])
    if any(b"".join(token for _, token in side) != spaced for side in sides):
        return [], []
    out = []
    for side in sides:
        end, found = 0, []
        for i, token in side:
            end += len(token)
            found.append((i, end))
        out.append(found)
    return out


def written_groups(a, b, cuts):
    groups, low = [], 0
    for high in cuts:
        groups.append("|".join(",".join(str(i) for i, end in side if low < end <= high) for side in (a, b)))
        low = high
    return ";".join(groups)


def test_links_and_groups_match_brute_force(spark):
    texts = ["plain words, and 1,234.5 numbers", "It's  <|endoftext|> über\n\n x <s> <0x41>", "한국어 текст 🙂", "a▁b", " no-break", "ﬁ", " " * 50_000 + "x"]
    docs = odd_documents(spark, texts).repartition(3)
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    want, counts = [], Counter()
    for row in docs.select("doc_id", "text").collect():
        a, b = tokens(row["text"], a_model, b_model) if row["text"] else ([], [])
        b_at = {end: i for i, end in b}
        links = [(i, b_at[end], end) for i, end in a if end in b_at]
        counts.update((i, j) for i, j, _ in links)
        groups = written_groups(a, b, [end for *_, end in links]) if len(a) < 20_000 else None
        want.append((row["doc_id"], len(a), len(b), links, groups))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    aligned = align_tokens(docs, FOLDER)
    order = lambda row: str(row)
    expected = sorted(
        (
            (doc, n_a, n_b, len(links), len(links), sum(counts[i, j] == best[j] for i, j, _ in links), sum(counts[i, j] for i, j, _ in links))
            for doc, n_a, n_b, links, _ in want
        ),
        key=order,
    )
    summary = alignment_summary(aligned).collect()
    assert sorted((tuple(row)[:-1] for row in summary), key=order) == expected
    sums = {hashlib.sha256(groups.encode()).hexdigest() if groups else groups for *_, groups in want if groups is not None}
    assert sums <= {row["groups_sha256"] for row in summary} and len(sums) > 6
    assert alignment_summary(align_tokens(docs.limit(0), FOLDER)).count() == 0
