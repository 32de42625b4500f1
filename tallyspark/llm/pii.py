"""Replace personal data by surrogates of the same type, format, gender and script.

Detected are e-mail addresses, phone, card, bank account and social security numbers, IP
addresses, and names. A name is found after a title, after words that introduce or greet
a person ("my name is", "Dear"), or by a common given name; every other mention of its
words in the same document is then replaced too, in capitals as well. A value's surrogate
depends only on the key and the value, so one person stays one person in every document.

Titles such as Dr tell no gender. Then the word's gender elsewhere in the document counts,
or else the name gets an ending of its own. A name without any of these cues in its document is
not found.

Numbers and addresses go through a keyed permutation of all strings of their pattern
(digits stay digits, letters stay letters of the same case), which cannot map two values
to one. Names are composed of syllables of their script, with an ending that fits the gender of
the title. Before any text is changed, all distinct values of the corpus are checked:
a surrogate that two values share, or that is itself a value in the corpus, is drawn
again, a longer one if need be. Only these exceptions are broadcast; names get enough syllables to keep the
expected number of them under a fixed bound.

Null texts stay null, and texts without personal data stay as they are. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.llm.words import give_back_memory
from tallyspark.session import stable_checkpoint

# Titles as written before a name, by the gender they tell; "x" tells none.
TITLES = {"m": ("Mr", "Mister", "Sir", "Lord", "Monsieur", "Herr", "Herrn", "Señor", "Sr", "Don", "Господин", "Κύριος"),
          "f": ("Mrs", "Ms", "Miss", "Lady", "Madam", "Mme", "Mlle", "Madame", "Mademoiselle", "Frau", "Señora", "Sra", "Señorita", "Srta", "Doña",
                "Госпожа", "Κυρία"),
          "x": ("Dr", "Doctor", "Prof", "Professor", "Professeur", "Professorin", "Docteur", "Doktor", "Doctora", "Profesor", "Profesora", "Rev",
                "Reverend", "Judge", "Senator", "Captain", "Capt", "Доктор", "Профессор", "Δρ")}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
# Words that a name follows without a title.
INTRODUCTIONS = ("[Mm]y name is", "[Hh]is name is", "[Hh]er name is", "Dear", "[Ss]igned by", "[Ss]incerely,", "[Rr]egards,", "[Ii]ch heiße", "[Mm]ein Name ist",
                 "Liebe", "Lieber", "Grüßen,?", "[Jj]e m'appelle", "[Mm]on nom est", "Cher", "Chère", "[Mm]e llamo", "[Mm]i nombre es", "Querido", "Querida",
                 "[Мм]еня зовут", "Уважаемый", "Уважаемая", "[Μμ]ε λένε", "(?:[Ff]ull|[Ff]irst|[Ll]ast) name:")
# Words that stand where a name could, but are none.
NO_NAMES = {*GENDER, *"""All Colleague Colleagues Customer Customers Editor Everyone Friend Friends Gentlemen God Hiring Ladies Manager Member Members
            Parents Reader Readers Santa Students Team Damen Herren Freunde Kollegen Kunden Clients Amis Amigos Amigo The This That Your My Our And But
            He She It They We You In On At Is Was For From With Und Der Die Das El La Los Las Le Les Et""".split()}
# Common given names that are no ordinary words or places.
GIVEN = {"m": """Adam Alan Albert Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Brian Carlos Charles Christian
                 Christopher Daniel David Diego Dieter Donald Edward Emmanuel Enrique Eric Fernando François Francisco Friedrich Gary George Gerhard Gregory Günter
                 Hans Heinrich Helmut Henri Henry Jacques James Javier Jason Jean Jeffrey Jens Jeremy Johann John Jonathan Jorge José Joseph Joshua Juan
                 Jürgen Karl Kenneth Kevin Klaus Lars Laurent Louis Lucas Luis Manuel Markus Matthew Matthias Michael Michel Miguel Mohammed
                 Nicholas Nicolas Olivier Oliver Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Richard Robert Roger Ronald Ryan Samuel Sebastian
                 Sergio Stefan Stephen Steven Thomas Timothy Tobias Uwe Walter Werner William Wolfgang
                 Александр Алексей Андрей Борис Виктор Дмитрий Иван Игорь Михаил Николай Олег Павел Пётр Сергей Юрий Γιάννης Γιώργος Δημήτρης Κώστας Νίκος""",
         "f": """Alice Amanda Amélie Ana Andrea Angela Anna Anne Barbara Birgit Brigitte Camille Carmen Carol Caroline Catherine Céline Christina Christine
                 Claire Claudia Cristina Deborah Diana Elena Elisabeth Elizabeth Emily Emma Eva Gabriele Hannah Heike Helen Helga Inés Ingrid Isabel Isabelle
                 Jane Jennifer Jessica Julia Julie Karen Katharina Kathleen Kimberly Laura Lauren Linda Lisa Lucía Margaret Maria María Marie Marta Martha
                 Megan Melissa Michelle Monika Monique Nancy Nathalie Nicole Olivia Pamela Patricia Petra Pilar Rachel Rebecca Renate Rosa Ruth Sabine Samantha
                 Sandra Sara Sarah Sharon Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Véronique
                 Анна Елена Екатерина Ирина Мария Наталья Ольга Светлана Татьяна Юлия Αικατερίνη Ελένη Κατερίνα Μαρία Σοφία"""}
GIVEN_GENDER = {name: gender for gender, names in GIVEN.items() for name in names.split()}
_longest_first = lambda words: "|".join(sorted(words, key=len, reverse=True))
_NAME_WORD = r"[^\W\d_a-zß-öø-ÿа-џα-ωά-ώ][^\W\d_]+"
_NAME = rf"{_NAME_WORD}(?:(?: (?:[A-ZА-ЯΑ-Ω]\. )?|[-'’]){_NAME_WORD}){{0,2}}"
_TITLE = rf"(?:{_longest_first(GENDER)})\b\.?"
PATTERNS = [
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    ("ip", r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])|(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("ssn", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    ("phone", r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?|\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?!\w)"),
    ("card", r"(?<!\w)[0-9](?:[ -]?[0-9]){12,18}(?!\w)"),
    ("name", rf"(?<!\w)(?:(?:{'|'.join(INTRODUCTIONS)})\s+(?:{_TITLE} )*|(?=[^\W\d_a-z])(?:(?:{_TITLE} )+|(?=(?:{_longest_first(GIVEN_GENDER)})\b)))(?P<who>{_NAME})"),
]
FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS))
WORD = re.compile(r"[^\W\d_]+")
HINT = "[0-9@]|" + "|".join([*GENDER, *INTRODUCTIONS, *GIVEN_GENDER])
# Syllables that names are composed of, and endings by gender, for each script.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga ge ka ke ko la le li lo ma me mi mo na ne ni no pa ra re ri ro sa se si ta te ti to va ve vi".split(),
             "cyrillic": "ба бе бо да де до ва ве га ка ко ла ле ли ло ма ме ми мо на не ни но па ра ре ри ро са се си та те ти то".split(),
             "greek": "βα βε γα γε δα δε κα κε κο λα λε λι μα με μι μο να νε νι νο πα ρα ρε ρι σα σε σι τα τε τι".split(),
             "han": "安 白 春 德 东 飞 光 海 和 华 建 江 金 乐 林 龙 明 宁 平 青 仁 山 天 万 晓 新 星 永 玉 元 志 中".split()}
ENDINGS = {"latin": {"m": "n", "f": "a", "x": "r"}, "cyrillic": {"m": "н", "f": "я", "x": "р"}, "greek": {"m": "ς", "f": "η", "x": "ρ"},
           "han": {"m": "伟", "f": "芳", "x": "文"}}
REDRAWS = 3  # surrogates of a value's own length that are tried before longer ones
MAX_EXCEPTIONS = 10_000


def _valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _name_kind(word: str, gender: str) -> str:
    script = "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "han" if "一" <= word[0] <= "鿿" else "latin"
    return f"name:{script}:{gender}"


def _entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value); each word of a name is an entity of its own, its value capitalised."""
    out, told, known = [], {}, {}  # told: gender by the start of a word; known: the first gender told of each word
    for m in FINDER.finditer(text):
        kind = m.lastgroup
        if kind == "name":
            words = [w for w in WORD.finditer(text, *m.span("who")) if w[0] not in NO_NAMES and len(w[0]) > 1]
            titles = [GENDER[t] for t in WORD.findall(text, m.start(), m.start("who")) if t in GENDER]
            gender = next((g for g in titles if g != "x"), GIVEN_GENDER.get(words[0][0], "x") if words else "x")
            for w in words:
                told[w.start()] = gender
                if known.get(w[0].lower(), "x") == "x":
                    known[w[0].lower()] = gender
        elif kind != "iban" or _valid_iban(m[0]):
            out.append((m.start(), m.end(), kind, m[0]))
    if not known:
        return out
    names, at = [], 0
    for start, end in [*((e[0], e[1]) for e in out), (len(text), len(text))]:
        for w in WORD.finditer(text, at, start):
            word = w[0].lower()
            if word in known and not w[0][0].islower():  # some scripts have no capitals
                if told.get(w.start(), "x") != "x":
                    known[word] = told[w.start()]  # later bare mentions mean the person named last
                names.append((w.start(), w.end(), _name_kind(w[0], known[word]), w[0].capitalize()))
        at = end
    return sorted(out + names)


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=16).digest(), "big")


def _permute(number: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it is back in range."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(6):
            spread = b"".join(_draw(key, label, turn, right, k).to_bytes(16, "big") for k in range(half // 128 + 1))
            left, right = right, left ^ (int.from_bytes(spread, "big") & mask)
        number = left << half | right
        if number < size:
            return number


def _same_pattern(value: str, key: bytes, label: str) -> str:
    """Another string with digits and letters at the same places."""
    bases = [(10, "0") if c.isdigit() else (26, "A") if "A" <= c <= "Z" else (26, "a") if "a" <= c <= "z" else None for c in value]
    number, size = 0, 1
    for c, base in zip(value, bases):
        if base:
            number, size = number * base[0] + ord(c) - ord(base[1]), size * base[0]
    number, out = _permute(number, size, key, f"{label}:{''.join(b[1] if b else c for c, b in zip(value, bases))}"), []
    for c, base in zip(reversed(value), reversed(bases)):
        if base:
            number, digit = divmod(number, base[0])
            c = chr(ord(base[1]) + digit)
        out.append(c)
    return "".join(reversed(out))


def surrogate(kind: str, value: str, key: bytes, syllables: int = 3, attempt: int = 0) -> str:
    """The replacement of one value; a higher attempt gives another one."""
    if kind.startswith("name"):
        _, script, gender = kind.split(":")
        number, parts = _draw(key, kind, value, attempt), []
        for _ in range(syllables):
            number, k = divmod(number, len(SYLLABLES[script]))
            parts.append(SYLLABLES[script][k])
        name = "".join(parts) + ENDINGS[script][gender]
        return name.upper() if value.isupper() and len(value) > 1 else name.capitalize()
    if kind == "ip":
        version = 6 if ":" in value else 4
        if version == 6 or all(int(x) < 256 for x in value.split(".")):
            size = 2 ** (128 if version == 6 else 32)
            number = int(ipaddress.ip_address(".".join(str(int(x)) for x in value.split(".")) if version == 4 else value))
            for _ in range(attempt + 1):
                number = _permute(number, size, key, kind)
            return str(ipaddress.IPv4Address(number)) if version == 4 else ipaddress.IPv6Address(number).exploded
    fixed = {"iban": 2, "phone": re.match(r"\+?[0-9]?", value).end() if value.startswith("+") else 0}.get(kind, 0)
    keep = value[value.rindex("."):] if kind == "email" else ""
    body = value[fixed:len(value) - len(keep)]
    for _ in range(attempt + 1):
        body = _same_pattern(body, key, f"{kind}:{value[:fixed]}{keep}")
    if attempt >= REDRAWS:  # few or no other strings have this pattern
        number, letters = _draw(key, kind, value, attempt), "abcdefghijklmnopqrstuvwxyz" if kind == "email" else "0123456789"
        for _ in range(attempt):
            number, k = divmod(number, len(letters))
            body += letters[k]
    return value[:fixed] + body + keep


def _rewrite(texts: pa.Array, replace) -> list[tuple[str | None, list[tuple[str, str]]]]:
    """Each text with its entities replaced, and the entities."""
    maybe = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
    out = []
    for text, check in zip(texts, maybe):
        text = text.as_py()
        found = _entities(text) if check else []
        if found and replace:
            pieces, at = [], 0
            for start, end, kind, value in found:
                new = replace(kind, value)
                pieces += [text[at:start], new.upper() if kind.startswith("name") and text[start:end].isupper() else new]
                at = end
            text = "".join(pieces) + text[at:]
        out.append((text, [(kind, value) for _, _, kind, value in found]))
    give_back_memory()
    return out


def distinct_entities(docs: DataFrame) -> DataFrame:
    """(kind, value) of all personal data in ``text``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
    find = F.arrow_udf(lambda texts: pa.array([[{"kind": k, "value": v} for k, v in e] for _, e in _rewrite(texts, None)], kind),
                       "array<struct<kind:string,value:string>>")
    return docs.select(F.explode(find("text")).alias("e")).select("e.kind", "e.value").distinct()


def find_exceptions(entities: DataFrame, key: bytes, syllables: int) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate is taken or is a real value."""
    draw = F.arrow_udf(lambda kinds, values, attempts: pa.array([
        surrogate(k.as_py(), v.as_py(), key, syllables, a.as_py()) for k, v, a in zip(kinds, values, attempts)], pa.string()), "string")
    drawn = stable_checkpoint(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt")))
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n"))
        bad = (owner.join(real, ["kind", "surrogate"], "left").where("n > 1 or real")
               .select("kind", "surrogate", F.when(F.col("real").isNull(), F.col("owner.value")).alias("stays")))
        if bad.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        again = drawn.join(bad.withColumn("hit", F.lit(True)), ["kind", "surrogate"], "left")
        redraw = F.col("hit") & ~F.col("value").eqNullSafe(F.col("stays"))
        again = again.select("kind", "value", (F.col("attempt") + F.coalesce(redraw, F.lit(False)).cast("int")).alias("attempt"), "surrogate",
                             F.coalesce(redraw, F.lit(False)).alias("redraw"))
        drawn = stable_checkpoint(again.where("not redraw").drop("redraw").unionByName(
            again.where("redraw").drop("redraw", "surrogate").withColumn("surrogate", draw("kind", "value", "attempt"))))


def replace_entities(docs: DataFrame, key: str, name: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; the new text goes to column ``name``."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    entities = stable_checkpoint(distinct_entities(docs))
    names = entities.where(F.col("kind").startswith("name")).count()
    # n names over S ** k possible ones share a surrogate in about n * n / (2 * S ** k) cases.
    least = min(map(len, SYLLABLES.values()))
    syllables = max(3, math.ceil(math.log(max(names, 1) ** 2 * 10 / MAX_EXCEPTIONS + 1, least)))
    rows = find_exceptions(entities, secret, syllables).collect()
    exceptions = docs.sparkSession.sparkContext.broadcast({(r["kind"], r["value"]): r["attempt"] for r in rows})

    def rewrite(texts: pa.Array) -> pa.Array:
        known: dict[tuple[str, str], str] = {}

        def replace(kind: str, value: str) -> str:
            if (kind, value) not in known:
                known[kind, value] = surrogate(kind, value, secret, syllables, exceptions.value.get((kind, value), 0))
            return known[kind, value]

        return pa.array([text for text, _ in _rewrite(texts, replace)], pa.string())

    return docs.withColumn(name, F.arrow_udf(rewrite, "string")("text"))


ship_by_value(__name__)
