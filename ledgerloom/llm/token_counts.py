"""Count the tokens of texts under a unigram piece model.

The best split of a word into pieces is the one with the highest sum of log
probabilities.  Its forward score at each position depends only on the
characters before that position, so words with a common prefix share the work:
distinct words go into a trie, every new node gets its forward score once, and
the node where a word ends stores the word's token count.
"""

from __future__ import annotations

from itertools import chain
from math import log

from pyspark.sql import DataFrame

from ledgerloom.llm.texts import map_texts

WORD_START = "▁"
# Words whose counts a task keeps between batches; this bounds memory, not results.
KEPT_WORDS = 300_000


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log probabilities by Zipf's law.

    The model lists its pieces by falling frequency but stores merge ranks, not
    probabilities; rank r gets a probability in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -log(r) - norm for r, p in enumerate(pieces, 1)}


class PieceTrie:
    """Token counts of words, by forward scores shared between their prefixes.

    The new words of a batch are visited in sorted order, which is a depth-first
    walk over their trie.  Only the nodes on the branch down to the current word
    are in memory; ``terminal`` keeps the counts of the nodes where words end.
    """

    def __init__(self, scores: dict[str, float], most_words: int = KEPT_WORDS):
        # Every ending of a piece, with the piece's score or None if it is no piece itself.
        self.endings: dict[str, float | None] = dict.fromkeys(p[i:] for p in scores for i in range(len(p)))
        self.endings |= scores
        # A character that no piece holds is a token of its own, less likely than any piece.
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.most_words = most_words
        self.terminal: dict[bytes, int] = {}

    def insert(self, words: set[bytes]) -> None:
        """Store the token count of every word; of equally likely splits, the one with fewer tokens."""
        if len(self.terminal) > self.most_words:
            self.terminal.clear()
        endings, unknown, terminal = self.endings, self.unknown, self.terminal
        best, tokens, last = [0.0], [0], ""
        for word in sorted(words.difference(terminal)):
            text = WORD_START + word.decode()
            shared, most = 0, min(len(text), len(last))
            while shared < most and text[shared] == last[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                high, few = best[-1] + unknown, tokens[-1] + 1
                start = end - 1
                while start >= 0 and (piece := text[start:end]) in endings:
                    score = endings[piece]
                    if score is not None:
                        score += best[start]
                        if score > high or score == high and tokens[start] + 1 < few:
                            high, few = score, tokens[start] + 1
                    start -= 1
                best.append(high)
                tokens.append(few)
            last = text
            terminal[word] = tokens[-1]


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) per document.

    ``scores`` is a vocabulary file's content, so its size does not depend on
    the data.  An empty or NULL text has no tokens; repeated rows are counted
    once each; columns other than doc_id and text are ignored.
    """

    def make():
        trie = PieceTrie(scores)
        count = trie.terminal.__getitem__

        def work(ids, texts):
            words = [text.split() for text in texts]
            trie.insert(set(chain.from_iterable(words)))
            return [ids, [len(w) for w in words], [sum(map(count, w)) for w in words]]

        return work

    return map_texts(docs, "doc_id long, n_words long, n_tokens long", make)
