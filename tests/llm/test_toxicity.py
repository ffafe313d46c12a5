"""The letter models against Kneser-Ney smoothing written out with dictionaries. All words are made up for the test."""

import math
from collections import Counter

import numpy as np

from rillet.llm import toxicity

ORDINARY = ["tallo", "tallen", "merra", "merra", "merro", "tallo", "é", "tallo"]
TOXIC = ["grumph", "grumpho", "grumphen", "merra", "grumph", "grumph"]


def runs_of(word, n):
    """All runs of n letters that end at a letter of the word or at its end."""
    padded = " " * toxicity.ORDER + word + "\n"
    return [padded[at - n + 1:at + 1] for at in range(toxicity.ORDER, len(padded))]


class PlainModels:
    def __init__(self, **words):
        words["both"] = [w for own in words.values() for w in own]
        self.counts = {}
        for name, own in words.items():
            raw = {n: Counter(g for w in own for g in runs_of(w, n)) for n in range(1, toxicity.ORDER + 1)}
            for n, grams in raw.items():
                for gram, count in grams.items():
                    if n < toxicity.ORDER and gram[0] != " ":
                        count = sum(longer[1:] == gram for longer in raw[n + 1])
                    self.counts[name, gram] = count
        self.letters = len({g for (name, g) in self.counts if name == "both" and len(g) == 1}) + 1

    def chance(self, name, gram):
        if not gram:
            return 1 / self.letters
        lower = self.chance("both", gram[1:])
        follow = [c for (n, g), c in self.counts.items() if n == name and len(g) == len(gram) and g[:-1] == gram[:-1]]
        if not follow:
            return lower
        cut, own = (lambda c: min(c, toxicity.DISCOUNT)), self.counts.get((name, gram), 0)
        return (own - cut(own) + sum(map(cut, follow)) * lower) / sum(follow)

    def log_ratio(self, word):
        return sum(math.log(self.chance("toxic", g) / self.chance("ordinary", g)) for g in runs_of(word, toxicity.ORDER))


def test_letter_models_are_kneser_ney_models():
    words = [w.encode() for w in ORDINARY + TOXIC]
    toxic = np.arange(len(words)) >= len(ORDINARY)
    fitted = toxicity.LetterModels.fit(list(toxicity.count_letters(words, np.stack([~toxic, toxic]).astype(float))))
    plain = PlainModels(ordinary=ORDINARY, toxic=TOXIC)
    asked = sorted({*ORDINARY, *TOXIC, "grum", "merrumph", "x", "tallumpho"})
    np.testing.assert_allclose(fitted.log_ratios([w.encode() for w in asked]), [plain.log_ratio(w) for w in asked], atol=1e-9)


def test_evidence_of_odd_texts():
    model = toxicity.ToxicityModel(toxicity.LetterModels())
    assert model.evidence([None, "", "a b"]).tolist() == [[0, 0]] * 3
    assert model.evidence([]).shape == (0, 2) and len(model.scores([])) == 0
