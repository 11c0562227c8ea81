"""Plain Python statements of what the text operators return, for comparison, and rows to try them on."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
HEX = lambda data: hashlib.sha256(data).hexdigest()

# Made-up texts with odd shapes: nothing, blanks, repeats, long runs, several scripts, line breaks of all kinds.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a b", "a b c a b c", "x " * 200, "one\ntwo\none\n\n \n \none", "\x0b\x0cword\r\n\tword word x",
    "a b c d e f g h i j " * 30, "#$ % & | <a> *" * 20, "é" * 70, "日本語 テキスト 🙂 " * 20, "line one here\n" * 40, "A" * 3000, "1 " * 3000,
    " leading and trailing ", "tab\tseparated\twords", "0\x00zero byte \x1f\x1c unit",
]
# Personal data made up for these tests.
PRIVATE_TEXTS = [
    "mail a.b+c@mail.example.com, and x@y.z_q@w.example.org.", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 0255.000.1.01", "@@ a@b a@b. a@b.c- .@-.-",
    "4034 9967 3251 4675 or 4034-9967-3251-4675, not 4034996732514676", "12  4034996732514675 7", "call +1 (642) 555-5338. or +12 or + 1234567890",
    "+1234567890123456 +49 30 123456 () +1-2", "é🙂 a@b.co é🙂 8.8.8.8 🙂", "a" * 5000 + "@x.y", "9" * 5000, "1 2 " * 900, "." * 300 + "@a.b",
    "DE89 3704 0044 0532 0130 00 and GB82WEST12345698765432 and GB83WEST12345698765432", 'token = "a448b0667399ff1a7e901d2aa447171b1a97a303" and a448b0667399ff1a7e90',
]
LICENSE_TEXTS = [
    "Released under the MIT License.", "mit-license; Apache\nLicense GENERAL PUBLIC LICENSE mit license", "limit license", "license", "MIT  (license)", "émit license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and more", "Licensed under CC BY-NC 4.0.", "free of charge person software",
]


def all_words(text):
    return WORD.findall(text or "")


def quality(text):
    text = text or ""
    w = all_words(text)
    grams = Counter(zip(w, w[1:], w[2:]))
    covered = {j for i in range(len(w) - 2) if grams[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(w), sum(map(len, w)), symbols, dup, len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w)


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def private(text):
    text = text or ""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(r, text) if ok(m[0])] for k, (r, ok) in kinds.items()}
    return *map(len, spans.values()), HEX(",".join(x for s in spans.values() for x in s).encode())


def licenses(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    places = [(i, label) for name, label in names.items() for i in range(len(w)) if tuple(w[i:i + len(name)]) == name]
    starts = [i for i, _ in places]
    return len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))
