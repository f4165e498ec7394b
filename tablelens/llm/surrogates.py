"""Personal data replaced by invented values of the same kind and form.

Detected are e-mail addresses, telephone, card and bank account numbers,
identity numbers, IP addresses, secret keys, passwords, and names after a form
of address or words such as "my name is". Other names and postal addresses
are not found. A replacement is derived from the original with a secret key. It has the original's
format: digits stay digits, capitals stay capitals, punctuation stays; names
keep their script and gender, card numbers their check digit's validity.

One original has one replacement in the whole collection, however it is
written ("+1 (411) 555-1507", "+14115551507"), so references stay intact.
Two originals never share one, and none is itself an original elsewhere:
where that would happen, all but one draw again (:func:`assign`).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.sources.store import work_root

#: Forms of address, by the gender they tell.
TITLES = {
    "m": "Mr Mister Herr Monsieur Señor Don Господин",
    "f": "Mrs Ms Miss Frau Madame Mme Señora Doña Госпожа",
    "n": "Dr Prof Professor Доктор",
}
#: Given names and family names for replacements, by script and gender.
GIVEN = {
    "latin": {
        "m": "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karim Leon Martin Nils Oscar Paul Robin Simon Tomas Victor",
        "f": "Anna Bella Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Tina Vera",
        "n": "Alex Ariel Casey Charlie Chris Dana Eden Frances Jamie Jordan Kim Lou Morgan Noa Quinn Robin Sam Sasha Taylor Toni",
    },
    "cyrillic": {
        "m": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим",
        "f": "Анна Вера Галина Дарья Елена Ирина Ксения Лариса Мария Ольга",
        "n": "Валя Женя Паша Саша Слава Шура",
    },
}
_SOUNDS = {
    "latin": ("b d f g h k l m n p r s t v w br dr gr kl st".split(), "a e i o u".split(), "n r s l nd rt".split()),
    "cyrillic": ("б в г д к л м н п р с т".split(), "а е и о у".split(), "н в р к".split()),
}
_EMAIL = re.compile(r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")
_NUMBER = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{1,7}(?!\d))"
    r"|(?P<identity>\d{3}-\d{2}-\d{4}(?!\d))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|(?=(?: ?\d){9})0\d{1,4}(?: \d{2,8}){1,4}(?!\d)))"
)
#: International bank account numbers, and IP addresses of eight groups; both are checked further.
_ACCOUNT = re.compile(r"\b[A-Z]{2}\d{2}(?=(?: ?[A-Z\d]){11})(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b")
_LONG_IP = re.compile(r"(?<![\w:.])(?=[\dA-Fa-f:]*\d)[\dA-Fa-f]{0,4}(?::[\dA-Fa-f]{0,4}){3,7}(?![\w:])")
#: How keys of well-known services begin; what follows is secret.
_ISSUED = (
    r"(?<![\w-])(?:(?:AKIA|ASIA)(?=[0-9A-Z]{16}\b)|gh[opsur]_(?=\w{20})|github_pat_(?=\w{20})|glpat-(?=[\w-]{20})"
    r"|[prs]k_(?:live|test)_(?=\w{16})|sk-(?=[\w-]*\d)(?=[\w-]{20})|xox[a-z]-(?=[\w-]{10})|AIza(?=[\w-]{35})"
    r"|hf_(?=\w{30})|npm_(?=\w{36})|eyJ(?=[\w-]+\.[\w-]+\.))"
)
#: Secret keys and passwords, each as the group of a pattern, by the small-letter
#: words of which a text must have one; that is much faster to tell.
_SECRETS = {
    "\" '": re.compile(r"(?<=[\"'])([0-9a-f]{32,64}|[0-9A-F]{32,64})(?=[\"'])"),
    "akia asia gho_ ghp_ ghr_ ghs_ ghu_ github_pat_ glpat- k_live_ k_test_ sk- xox aiza hf_ npm_ eyj": re.compile(
        _ISSUED + r"([\w-]+(?:\.[\w-]+)*)"
    ),
    # A long value with digits and letters after a word for a key; no paths and no calls.
    "token secret key bearer credential": re.compile(
        r"(?i:token|secret|key|bearer|credential)s?[\"']?(?:[ \t]*[:=]>?[ \t]*|[ \t]+(?:is[ \t]+)?)(?i:(?:bearer|basic)[ \t]+)?[\"']?"
        rf"(?!{_ISSUED}|[/.])(?=[\w+/.~-]*\d)(?=[\w+/.~-]*[A-Za-z])(?=[\w+/.~-]{{16}})"
        r"(?>([\w+/~-]+(?:\.[\w+/~-]+)*={0,2}))(?![(\[])"
    ),
    # Any value assigned to a password; a plain word after a colon or "is" only if nothing follows it in the line.
    "password passwd passphrase pwd": re.compile(
        r"(?i:password|passwd|passphrase|pwd)[\"']?(?:=[\"']?|[ \t]*[:=]>?[ \t]*[\"']|[ \t]*[:=]>?[ \t]*(?=\S*\d|\S+[ \t]*(?:\n|\Z))"
        r"|[ \t]+(?:(?:is|was)[ \t]+)?[\"']?(?=\S*\d)(?=\S*[A-Za-z]))"
        rf"(?!{_ISSUED}|(?i:none|null|nil|true|false|undefined)\b|[\w.]+(?:\(\S*\)|\[\S*\]))"
        r"(?=[^\s\"'<>,;&]*[^\W_])([^\s\"'<>,;&]*[^\s\"'<>,;&.)?!])"
    ),
    # A private key to its end line, or as far as the text has it.
    "private": re.compile(
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        r"((?:(?!-----).)+(?=-----END)|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{32,})+)",
        re.DOTALL,
    ),
}
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_CAPITAL = r"[^\W\d_a-zа-яß-ÿ]"
_INITIAL = rf"{_CAPITAL}(?:\.[ -]?| )"
_PARTICLE = r"(?:van|von|de|del|della|di|da|du|dos)(?: (?:der|den|dem|la|las|los|le))? "
_DEGREE = "|".join(TITLES["n"].split())
#: A given or family name; degrees and suffixes such as Jr are none.
_NAME = re.compile(rf"(?!(?:{_DEGREE}|Jr|Sr|II|III|IV)\b)(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:-[^\W\d_]+)*")
_TITLED = re.compile(
    r"\b(?P<title>" + "|".join(t for group in TITLES.values() for t in group.split()) + rf")\.? (?:(?:{_DEGREE})\.? )*"
    rf"(?P<names>(?:{_INITIAL}|{_PARTICLE}|{_NAME.pattern} )*{_NAME.pattern})"
)
#: What people say or write before their name; looked for first, since it is rare.
_INTRODUCTIONS = ("y name is ", "ch heiße ", "ch heisse ", "e m'appelle ", "e m’appelle ", "e llamo ", "еня зовут ", "ame: ")
_INTRODUCED = re.compile(
    r"(?:\b[Mm]y name is|\b[Ii]ch hei(?:ß|ss)e|\b[Jj]e m[’']appelle|\b[Mm]e llamo|\b[Мм]еня зовут|^(?:[Ff]ull )?[Nn]ame:) "
    rf"(?P<names>(?:(?:{_INITIAL}|{_PARTICLE}|{_NAME.pattern} )*{_NAME.pattern}))",
    re.MULTILINE,
)
_GENDER = {t: g for g, group in TITLES.items() for t in group.split()}


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, original) of the personal data in a text, in order, without overlaps.

    ``original`` is what the mentions of one thing have in common: digits of
    a number, lower-case letters of an address or name. Once a name has been
    found after a title, its given names, family name and initials are found
    in the whole text.
    """
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    for m in _NUMBER.finditer(text):
        original = m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])
        kind = next(k for k in ("ip", "card", "identity", "phone") if m[k])
        found.append((m.start(), m.end(), kind, m[0] if kind == "ip" else original))
    found += [(*m.span(), "account", m[0].replace(" ", "")) for m in _ACCOUNT.finditer(text) if _account_remainder(m[0]) == 1]
    found += [(*m.span(), "long_ip", IPv6Address(m[0]).exploded) for m in _long_ips(text) if _is_address(m[0])]
    small = text.lower()
    for words, pattern in _SECRETS.items():
        for m in pattern.finditer(text) if any(w in small for w in words.split()) else ():
            same = m[1].lower() if len(m[1]) >= 32 and _HEX.fullmatch(m[1]) else m[1]
            found.append((*m.span(1), "secret", same))
    names, initials = {}, {}
    # Where a name comes with several forms of address, one that tells the gender counts.
    people = [(_GENDER[m["title"]], m["names"]) for m in _TITLED.finditer(text)]
    if any(words in text for words in _INTRODUCTIONS):
        people += [("n", m["names"]) for m in _INTRODUCED.finditer(text)]
    for gender, whole in sorted(people, key=lambda p: p[0] == "n"):
        *given, family = _NAME.findall(whole)
        script = "cyrillic" if "Ѐ" <= family[0] <= "ӿ" else "latin"
        for part in given:
            if gender != "n" or not names.get(part, "").startswith("given"):
                names[part] = f"given {script} {gender}"
        names.setdefault(family, f"family {script}")
        initials.update((x, f"initial {script}") for x in re.findall(rf"\b{_CAPITAL}\b(?!['’])", whole))
    for name, kind in names.items():
        found += [(m.start(), m.end(), kind, name.lower()) for m in re.finditer(rf"\b{re.escape(name)}\b", text)]
    if initials:
        before = rf"(?=(?:\.[ -]?| )(?:{_INITIAL}|{_PARTICLE})*(?:{'|'.join(map(re.escape, names))})\b)"
        for m in re.finditer(rf"\b[{''.join(initials)}]\b{before}", text):
            found.append((m.start(), m.end(), initials[m[0]], m[0].lower()))
    apart, end = [], 0
    for x in sorted(found, key=lambda x: (x[0], -x[1])):
        if x[0] >= end:
            apart.append(x)
            end = x[1]
    return apart


def _account_remainder(number: str) -> int:
    """1 for an account number with the right check digits, its third and fourth character."""
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _long_ips(text: str) -> Iterator[re.Match]:
    return _LONG_IP.finditer(text) if "::" in text or text.count(":") >= 7 else iter(())


def _is_address(text: str) -> bool:
    try:
        return bool(IPv6Address(text))
    except ValueError:
        return False


def _valid_check_digit(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _like(c: str) -> str:
    """The characters that can stand for ``c``: digits, capitals or small letters."""
    return "0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else "abcdefghijklmnopqrstuvwxyz"


def surrogate(kind: str, original: str, key: str, draw: int = 0) -> str:
    """The replacement that ``original`` draws at its ``draw``-th attempt."""
    sort, *form = kind.split(" ")
    seed = b"".join(
        hashlib.blake2b(f"{kind}\0{original}\0{draw}{part}".encode(), key=key.encode()[:64], digest_size=64).digest()
        for part in (f"\0{i}" * (i > 0) for i in range(1 + len(original) // 80 * (sort == "secret")))
    )
    number = int.from_bytes(seed, "little")

    def pick(choices):
        nonlocal number
        number, i = divmod(number, len(choices))
        return choices[i]

    if sort == "given" and draw < 4:
        return pick(GIVEN[form[0]][form[1]].split()).lower()
    if sort == "initial":
        letters = "abcdefghijklmnoprstvw" if form[0] == "latin" else "абвгдеиклмнопрст"
        return pick(letters.replace(original, ""))
    if sort in ("given", "family"):
        starts, vowels, ends = _SOUNDS[form[0]]
        name = "".join(pick(starts) + pick(vowels) for _ in range(2 + draw // 4)) + pick(ends)
        return name + ("а" if form[0] == "cyrillic" else "a") * (form[-1] == "f")
    if sort == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if sort == "long_ip":
        return ":".join("".join(pick("0123456789abcdef") for _ in range(4)) for _ in range(8))
    if sort == "account":
        rest = "".join(pick(_like(c)) for c in original[4:])
        return f"{original[:2]}{98 - _account_remainder(original[:2] + '00' + rest):02}{rest}"
    if sort == "secret":
        if len(original) >= 32 and _HEX.fullmatch(original):
            return "".join(pick("0123456789abcdef") for _ in original)
        # Short ones grow if many draws were taken. Escapes such as \\n stay.
        longer = original + "a" * (draw // 4)
        return re.sub(r"(?<!\\)[^\W_]", lambda m: pick(_like(m[0])), longer)
    if sort == "email":
        local, _, domain = original.rpartition("@")
        host, _, top = domain.rpartition(".")
        swap = lambda part: "".join(
            pick("0123456789") if c.isdigit() else pick("abcdefghijklmnopqrstuvwxyz") if c.isalpha() else c for c in part
        )
        return f"{swap(local)}@{swap(host)}.{top}"
    kept = {"card": 1, "phone": max(0, len(original) - 10)}.get(sort, 0)  # issuer's and country's digits
    digits = original[:kept] + "".join(pick("0123456789") for _ in original[kept:])
    if sort == "card":
        valid = _valid_check_digit(original)
        digits = next(d for i in range(10) if _valid_check_digit(d := f"{digits[:-1]}{(int(digits[-1]) + i) % 10}") == valid)
    return digits


def in_form_of(mention: str, kind: str, value: str) -> str:
    """``value`` written like ``mention``: its punctuation or its capitals."""
    if kind in ("card", "identity", "phone"):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    if kind == "account":
        characters = iter(value)
        return "".join(c if c == " " else next(characters) for c in mention)
    if mention.isupper():
        return value.upper()
    return value.capitalize() if kind.startswith(("given", "family")) else value


def assign(originals: DataFrame, key: str) -> DataFrame:
    """(kind, original, value): a replacement for every row of ``originals`` (kind, original).

    Values of a kind are distinct and none of them is an original. Of those
    that draw one value the smallest original keeps it; the others and those
    that draw an original draw again. Initials are too few for that: each
    has one value, which others may share.
    """

    def draw(attempt: int):
        @F.arrow_udf("string")
        def drawn(kinds: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array([surrogate(k.as_py(), v.as_py(), key, attempt) for k, v in zip(kinds, values)], pa.string())

        return drawn("kind", "original")

    originals = originals.distinct().checkpoint()
    taken = originals.select("kind", F.col("original").alias("value"))
    initial = F.col("kind").startswith("initial")
    done = originals.where(initial).withColumn("value", draw(0))
    waiting, attempt = originals.where(~initial), 0
    while True:
        drawn = waiting.withColumn("value", draw(attempt)).checkpoint()
        free = drawn.join(taken, ["kind", "value"], "left_anti")
        won = free.groupBy("kind", "value").agg(F.min("original").alias("original")).select("kind", "original", "value").checkpoint()
        done = done.union(won)
        waiting = drawn.join(won, ["kind", "original"], "left_anti").select("kind", "original")
        if waiting.isEmpty():
            return done
        taken = taken.union(won.select("kind", "value"))
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of
    replaced mentions in ``n_replaced`` (long).

    All rows stay; texts without personal data, empty ones and NULL are
    unchanged. Equal texts change alike. ``key`` decides the replacements:
    the same key gives the same ones for the same collection.
    """
    work_root(docs.sparkSession)
    text = F.col(text_col).cast("string")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, t in enumerate(batch.column(1)):
                for row in find_entities(t.as_py()):
                    at.append(i)
                    rows.append((*row, t.as_py()[row[0] : row[1]]))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int32())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["digest", "start", "end", "kind", "original", "mention"],
            )

    found = (
        docs.where(text.isNotNull())
        .select(F.md5(text).alias("digest"), text.alias("text"))
        .mapInArrow(scan, "digest string, start int, end int, kind string, original string, mention string")
        .distinct()
        .checkpoint()
    )
    values = assign(found.select("kind", "original"), key)

    @F.arrow_udf("string")
    def written(mentions: pa.Array, kinds: pa.Array, new: pa.Array) -> pa.Array:
        return pa.array([in_form_of(m.as_py(), k.as_py(), v.as_py()) for m, k, v in zip(mentions, kinds, new)], pa.string())

    edits = (
        found.join(values, ["kind", "original"])
        .select("digest", "start", "end", written("mention", "kind", "value").alias("new"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "new"))).alias("_edits"))
        .withColumnRenamed("digest", "_edited")
    )

    @F.arrow_udf("string")
    def edited(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for t, changes in zip(texts, lists):
            t, parts, at = t.as_py(), [], 0
            for x in changes.as_py() or ():
                parts += t[at : x["start"]], x["new"]
                at = x["end"]
            out.append("".join(parts) + t[at:] if parts else t)
        return pa.array(out, pa.string())

    joined = docs.join(edits, F.md5(text) == F.col("_edited"), "left")
    new = F.when(F.col("_edits").isNull(), text).otherwise(edited(text, F.col("_edits")))
    n = F.coalesce(F.size("_edits"), F.lit(0)).cast("long")
    return joined.withColumns({text_col: new, "n_replaced": n}).drop("_edits", "_edited")
