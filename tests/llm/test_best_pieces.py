"""The best split of words into pieces, against trying every split."""

from crease.llm.pieces import Pieces, best_pieces

SCORES = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -4.5, "aba": -5.0, "c": -1.0}
OWN = Pieces({piece: (i, score) for i, (piece, score) in enumerate(SCORES.items())}, list(range(100, 356)), [])


def every_split(word):
    """(log probability, sizes, ids) of each way to write a word; a character without a piece stands as its bytes."""
    if not word:
        yield 0.0, (), ()
    for size in range(1, len(word) + 1):
        part = word[:size]
        if part in OWN.table:
            ids, score = (OWN.table[part][0],), OWN.table[part][1]
        elif size == 1:
            ids, score = tuple(100 + x for x in part.encode()), OWN.unknown
        else:
            continue
        for rest, sizes, others in every_split(word[size:]):
            yield score + rest, (size, *sizes), ids + others


def test_best_pieces_equal_the_best_of_all_splits():
    words = ["abab", "c", "", "baab", "aé☃b", "abacaba", "ababababab"]
    ids, sizes = best_pieces(OWN, words)
    assert sizes.sum() == len(ids)
    at = 0
    for word, n in zip(words, sizes):
        assert tuple(ids[at:at + n]) == max(every_split(word))[2], word
        at += n
    assert [len(part) for part in best_pieces(OWN, [])] == [0, 0]
