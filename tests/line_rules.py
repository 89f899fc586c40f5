"""Plain-Python statements of the landed-line rules, one line at a time.

They serve as brute-force references for the Spark parsers.
"""

import re

SPACE = " \t\r"
INTEGER = re.compile(r"[+-]?[0-9]+\Z")
DECIMAL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\Z")


def _long(text):
    if not INTEGER.match(text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _double(text):
    if not DECIMAL.match(text):
        return None
    body = text.lstrip("+-")
    sign = -1.0 if text.startswith("-") else 1.0
    if body == "NaN":
        return float("nan")
    if body == "Infinity":
        return sign * float("inf")
    return float(text.rstrip("fFdD"))


def is_data_line(offset, line):
    return offset != 0 and line.strip(SPACE) != ""


def parse_rating(line):
    """(user_id, movie_id, rating) or None when malformed."""
    fields = line.split(",")
    if len(fields) < 3:
        return None
    ids = []
    for f in fields[:2]:
        f = f.strip(SPACE)
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        ids.append(_long(f))
    rating_text = fields[2].strip(SPACE)
    if None in ids or not DECIMAL.match(rating_text):
        return None
    return ids[0], ids[1], _double(rating_text)


def parse_movie(line):
    """(movie_id, title) or None when malformed."""
    head, comma, rest = line.partition(",")
    movie_id = _long(head.strip(SPACE))
    if movie_id is None:
        return None
    if not comma:
        return movie_id, ""
    if not rest.startswith('"'):
        return movie_id, rest.split(",", 1)[0]
    out, i = [], 1
    while i < len(rest):
        ch = rest[i]
        if ch == '"':
            if i + 1 < len(rest) and rest[i + 1] == '"':
                out.append('"')
                i += 2
                continue
            if i + 1 == len(rest) or rest[i + 1] == ",":
                return movie_id, "".join(out)
            return None
        out.append(ch)
        i += 1
    return None
