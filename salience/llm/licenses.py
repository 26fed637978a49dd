"""Licence scans with a trained paragraph classifier.

Texts are read in overlapping windows. A logistic regression over sparse word
n-grams gives each licence family, and the class of windows without a licence,
a probability that is calibrated on windows kept out of training. It learns from
variations of the notices below, set among ordinary paragraphs of the corpus.

A prediction counts only if the window also holds a notice of that family: its
telling phrases word for word, and most of the rest. Where notices of several
families fit the same words, the one that explains most of them is compared, so
near relatives such as two versions of a licence are kept apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names by which notices refer to each family.
NAMES = {
    "AGPL-3.0": ["AGPL-3.0", "AGPLv3"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1", "Apache-1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache Software License, Version 2.0", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "New BSD License", "Simplified BSD License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL-2.0"],
    "GPL-1.0": ["GPL-1.0", "GPLv1"],
    "GPL-2.0": ["GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GPL-3.0", "GPLv3"],
    "ISC": ["ISC License", "ISC"],
    "LGPL-2.1": ["LGPL-2.1", "LGPLv2.1"],
    "LGPL-3.0": ["LGPL-3.0", "LGPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL-2.0"],
    "Public domain": ["CC0 1.0", "Creative Commons Zero 1.0", "Unlicense"],
}
# How a notice introduces the name. Phrases in braces must stand in a text as they are.
FRAMES = ["Licensed {{under the {}}}.", "Under the {{terms of the {}}}.", "{{SPDX-License-Identifier: {}}}"]
# Notices with a wording of their own.
WORDINGS = {
    "Apache-2.0": [
        'Licensed {under the Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with the License.',
    ],
    "Apache-1.1": [
        "The {Apache Software License, Version 1.1}. Copyright The Apache Software Foundation. All rights reserved. "
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD": [
        "{Redistribution and use in source} and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute {this software for any purpose} with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the {terms of the Mozilla Public License, v. 2.0}."],
    "Public domain": [
        "This is free and unencumbered software {released into the public domain}.",
        "{Dedicated to the public domain} under CC0 1.0.",
    ],
    "All rights reserved": ["{All rights reserved}.", "Copyright. {All rights reserved} by the author."],
}
# GNU licences: middle of the name, what the notice calls the work, and versions.
GNU = {"GPL": ("General", "program", ["1", "2", "3"]), "LGPL": ("Lesser General", "library", ["2.1", "3"]), "AGPL": ("Affero General", "program", ["3"])}
# Conditions of Creative Commons licences, and their versions.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "3.0", "4.0"]

# Ordinary paragraphs for training, and variations made of each notice.
TRAIN_PARAGRAPHS, VARIATIONS = 2000, 12
# Words in more than this share of ordinary paragraphs are no features by themselves.
COMMON = 0.02
# Texts are read in windows of so many words, each half over the one before. No notice is longer than half of one.
WINDOW = 128
# Least probability of a family, and least share of a notice's n-grams present.
CONFIDENT, ALIKE = 0.5, 0.6
# Windows more likely than this to hold no licence are not compared with notices.
UNLIKELY = 0.9

_WORD = re.compile(r"[a-z]+|[1-9][0-9]*")
# Words that the same notice is written with or without.
_OPTIONAL = {"a", "an", "the", "v", "version"}


def _notices() -> dict[str, list[str]]:
    """All notices by family."""
    names = {family: list(own) for family, own in NAMES.items()}
    found = {family: list(own) for family, own in WORDINGS.items()}
    for short, (kind, work, versions) in GNU.items():
        name = f"GNU {kind} Public License"
        opening = f"This {work} is free software: you can redistribute it and/or modify it under the"
        for version in versions:
            family = f"{short}-{version if '.' in version else version + '.0'}"
            names[family] += [f"{name}, version {version}", f"version {version} of the {name}"]
            found.setdefault(family, []).extend([
                f"{opening} terms of the {{{name}}} as published by the Free Software Foundation, either {{version {version} of the License}}, or any later version.",
                f"{opening} {{terms of the {name} version {version}}} as published by the Free Software Foundation.",
                f"{opening} {{terms of version {version} of the {name}}} as published by the Free Software Foundation.",
            ])
        # Without a version any may be chosen, the latest too.
        found[family].append(f"{opening} terms of the {{{name}}}")
    for short, long in CREATIVE_COMMONS.items():
        names[f"CC-{short}"] = [f"{name} {v}" for v in CREATIVE_COMMONS_VERSIONS for name in (f"CC {short}", f"Creative Commons {long}")]
    for family, own in names.items():
        found.setdefault(family, []).extend(frame.format(name) for frame, name in product(FRAMES, own))
    return dict(sorted(found.items()))


NOTICES = _notices()


def _words(text: str) -> list[str]:
    return [w for w in _WORD.findall(text.lower()) if w not in _OPTIONAL]


def _grams(words: list[str]) -> set:
    return {*words, *zip(words, words[1:])}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _apart(places: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Places that share no words; of those that do, the one where most n-grams were found."""
    taken: set[int] = set()
    kept = []
    for place in sorted(places, key=lambda p: (-p[0], *p[1:])):
        own = range(place[1], place[2])
        if taken.isdisjoint(own):
            taken.update(own)
            kept.append(place)
    return kept


class _Notice:
    """A notice to compare texts with."""

    def __init__(self, family: str, text: str):
        self.family, self.words = family, _words(text)
        self.grams = _grams(self.words)
        self.phrases = [_words(p) for p in re.findall(r"\{(.*?)\}", text)]
        self.marks = [f" {' '.join(p)} " for p in self.phrases]
        line = f" {' '.join(self.words)} "
        self.before = line.count(" ", 0, line.index(self.marks[0]))
        self.fixed = {w for p in self.phrases for w in p}

    def places(self, words: list[str], line: str) -> Iterator[tuple[int, int, int]]:
        """Where the notice stands in a window: n-grams found, first word, and the word after the last."""
        if not all(mark in line for mark in self.marks):
            return
        at, slack = line.find(self.marks[0]), len(self.words) // 4
        while at >= 0:
            low = max(line.count(" ", 0, at) - self.before, 0)
            span = words[max(low - slack, 0) : low + len(self.words) + slack]
            same = len(self.grams & _grams(span))
            if same >= ALIKE * len(self.grams) and all(mark in f" {' '.join(span)} " for mark in self.marks):
                end = min(low + len(self.words), len(words))
                while end > low + 2 and tuple(words[end - 2 : end]) not in self.grams:
                    end -= 1
                yield same, low, end
            at = line.find(self.marks[0], at + 1)


class LicenceModel:
    """One logistic regression for every family and one for windows without a licence, over the n-grams of the notices."""

    def __init__(self, ordinary: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.families = list(NOTICES)
        self.notices = [_Notice(family, text) for family, texts in NOTICES.items() for text in texts]
        usual = [_words(p)[:WINDOW] for p in ordinary]
        # A paragraph with a notice is no example of an ordinary one.
        usual = [p for p in usual if not self._compared(p)] or [[]]
        # Single words that any paragraph may have tell nothing; pairs of them do.
        common = Counter(w for p in usual for w in set(p))
        known = sorted({g for n in self.notices for g in n.grams if common[g] <= COMMON * len(usual)}, key=str)
        self.columns = {g: k for k, g in enumerate(known)}
        x, y = self._examples(usual, rng)
        held = np.arange(len(x)) % 4 == 3
        self._fit(x[~held], y[~held])
        self._calibrate(x[held], y[held])
        # A window with none of these words holds no notice's telling phrase. Rare ones pass over most text.
        self.telling = {min(n.phrases[0], key=lambda w: (common[w], -len(w), w)) for n in self.notices}

    def _examples(self, usual: list[list[str]], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Windows with one notice or two, with scrambled ones, and with none."""
        pick = lambda: [w for k in rng.integers(len(usual), size=3) for w in usual[k]][: rng.integers(WINDOW)]
        none = len(self.families)
        rows, targets = [], []
        for notice in self.notices * VARIATIONS:
            own = notice
            family = self.families[rng.integers(none)]
            other = rng.choice([n for n in self.notices if n.family == family])
            kept = lambda n: [w for w in n.words if w in n.fixed or rng.random() > 0.05]
            second = rng.random() < 0.5
            rows.append([*pick()[WINDOW // 2 :], *kept(own), *(kept(other) if second else []), *pick()[: WINDOW // 2]])
            targets.append({self.families.index(n.family) for n in ([own, other] if second else [own])})
            # The same words out of order, or a few of them, are no notice.
            rows.append([*pick(), *rng.permutation(own.words)[: rng.integers(len(own.words) // 2 + 1)]])
            targets.append({none})
        rows += usual
        targets += [{none}] * len(usual)
        x = np.zeros((len(rows), len(self.columns) + 1), np.float32)
        y = np.zeros((len(rows), none + 1), np.float32)
        for k, words in enumerate(rows):
            x[k, [self.columns[g] for g in _grams(list(map(str, words))) if g in self.columns]] = 1
            y[k, list(targets[k])] = 1
        x[:, -1] = 1
        order = rng.permutation(len(x))
        return x[order], y[order]

    def _fit(self, x: np.ndarray, y: np.ndarray, steps: int = 150) -> None:
        self.weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
        seen = np.full_like(self.weights, 1e-8)
        for _ in range(steps):
            slope = x.T @ (y - _sigmoid(x @ self.weights)) / len(x) - 1e-5 * self.weights
            seen += slope**2
            self.weights += 0.3 * slope / np.sqrt(seen)

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Scale and shift of every score at which held-out windows are as likely as stated."""
        z = x @ self.weights
        self.scale, self.shift = np.ones(y.shape[1], np.float32), np.zeros(y.shape[1], np.float32)
        for _ in range(300):
            miss = y - _sigmoid(z * self.scale + self.shift)
            self.scale = np.maximum(self.scale + 0.05 * ((miss * z).mean(0) - 0.01 * (self.scale - 1)), 0.1)
            self.shift += 0.5 * (miss.mean(0) - 0.01 * self.shift)

    def chances(self, words: list[str]) -> np.ndarray:
        """Calibrated probability of each family in a window, and last that it holds no licence."""
        features = [self.columns[g] for g in _grams(words) if g in self.columns] + [-1]
        return _sigmoid(self.weights[features].sum(0) * self.scale + self.shift)

    def _compared(self, words: list[str]) -> list[tuple[int, int, int, str]]:
        line = f" {' '.join(words)} "
        return [(*place, n.family) for n in self.notices for place in n.places(words, line)]

    def _read(self, window: list[str]) -> Iterator[tuple[int, int, int, str, float]]:
        """Notices in a window, each with the probability of its family.

        Words of a notice whose family was predicted are blanked out before the
        rest is classified again, so a clear notice doesn't hide its neighbour.
        """
        places = _apart(self._compared(window))
        while places:
            chances = dict(zip(self.families, self.chances(window).tolist()))
            predicted = [p for p in places if chances[p[3]] >= CONFIDENT]
            if not predicted:
                break
            for place in predicted:
                yield *place, chances[place[3]]
                window = [*window[: place[1]], *[""] * (place[2] - place[1]), *window[place[2] :]]
            places = [p for p in places if p not in predicted]
        yield from ((*p, 0.0) for p in places)

    def scan(self, text: str | None) -> dict[str, float]:
        """Families declared anywhere in a text, with their best probability.

        Line ends count as spaces, as notices are often wrapped.
        """
        words = _words(text or "")
        if self.telling.isdisjoint(words):
            return {}
        places: dict[tuple, float] = {}
        for low in range(0, max(len(words) - WINDOW // 2, 1), WINDOW // 2):
            window = words[low : low + WINDOW]
            if self.telling.isdisjoint(window) or self.chances(window)[-1] > UNLIKELY:
                continue
            for same, start, end, family, chance in self._read(window):
                place = same, low + start, low + end, family
                places[place] = max(places.get(place, 0.0), chance)
        found: dict[str, float] = {}
        # A notice cut off by the end of a window stands whole in the next one, where more of it is found.
        for place in _apart(list(places)):
            if places[place] >= CONFIDENT:
                found[place[3]] = max(places[place], found.get(place[3], 0.0))
        return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, licenses, confidence`` for every row of ``docs``.

    ``licenses`` lists the licence families that a text declares, by name, and
    ``confidence`` the probability of each. Both are empty for texts without a
    notice and for null or empty texts. Repeated rows are scanned one by one.
    The ordinary paragraphs for training are the first ones by hash, each taken once.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    first = F.substring_index("text", "\n", 1)
    ordinary = rows.select(F.substring(first, 1, 1000).alias("line")).filter("line <> ''").distinct().orderBy(F.xxhash64("line")).limit(TRAIN_PARAGRAPHS)
    model = docs.sparkSession.sparkContext.broadcast(LicenceModel([r["line"] for r in ordinary.collect()]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(model.value.scan(t.as_py()).items()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([[name for name, _ in f] for f in found], pa.list_(pa.string())),
                    pa.array([[chance for _, chance in f] for f in found], pa.list_(pa.float64())),
                ],
                ["doc_id", "licenses", "confidence"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, licenses array<string>, confidence array<double>")
