"""Surrogates for personal data: every value found is replaced by a made-up one of its kind."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import staged, texts_of

#: Given names by gender and script.  A name is replaced by another one of its list.
GIVEN_NAMES = {kind: names.split() for kind, names in {
    "female, Latin": """
        Agnes Alice Alicia Amanda Amelia Amy Ana Andrea Angela Anja Anna Anne Antonia Astrid Barbara Beatriz
        Birgit Brigitte Camille Carla Carmen Carol Caroline Catherine Charlotte Chiara Christine Clara
        Claudia Cristina Deborah Diana Dorothy Elena Elisabeth Elizabeth Ella Emily Emma Esther Eva Fatima
        Fiona Francesca Françoise Gabriela Giulia Hannah Heather Heike Helen Helena Ines Inès Ingrid Irene
        Isabel Isabelle Jane Janet Jennifer Jessica Joan Johanna Julia Julie Karen Karin Katharina Katherine
        Kathleen Katrin Kim Laura Lena Linda Lisa Louise Lucia Lucía Lucy Madeleine Manon Margaret Maria
        María Marie Marina Marion Marta Martha Martina Mary Megan Melissa Michelle Monica Monika Nancy
        Natalie Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca
        Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Simone Sofia Sofía Sophia Sophie
        Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina Valérie Vanessa Veronica Victoria
        Virginia Wendy Yasmin""",
    "male, Latin": """
        Aaron Adam Adrian Ahmed Alain Alan Alberto Alejandro Alexander Alfred Ali Álvaro Andreas Andrew
        André Anthony Antoine Antonio Arthur Benjamin Bernd Bernhard Brian Bruno Carlos Charles Christian
        Christopher Claude Daniel David Dennis Diego Dieter Dirk Donald Edward Emil Emmanuel Enrique Eric
        Erik Fernando Francisco François Frank Franz Fred Gabriel Gary George Georg Gerhard Gilles Giovanni
        Giuseppe Gregory Guillaume Günter Hans Harald Harry Heinz Helmut Henri Henry Hugo Ian Ivan Jacob
        Jacques James Jan Jason Javier Jean Jeffrey Jens Jerry Joachim Johann John Jonas Jonathan Jorge José
        Joseph Joshua Juan Julien Jürgen Karl Keith Kenneth Kevin Klaus Lars Laurent Leo Leon Lorenzo Louis
        Luca Lucas Luis Lukas Manfred Manuel Marc Marco Mario Markus Martin Mathieu Matthew Matthias Maurice
        Max Michael Michel Miguel Mohamed Mohammed Nicholas Nicolas Nils Oliver Olivier Oscar Otto Pablo
        Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralf Raymond Richard Robert Roger
        Roland Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Sven Théo Thierry
        Thomas Timothy Tobias Uwe Vincent Walter Werner William Wolfgang Yves""",
    "female, Cyrillic": """
        Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Елизавета
        Ирина Ксения Лариса Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана София
        Тамара Татьяна Юлия""",
    "male, Cyrillic": """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир
        Геннадий Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Максим Михаил Никита
        Николай Олег Павел Пётр Роман Сергей Юрий""",
}.items()}
#: Family names that tell that the capitalised word before them is a name too.
FAMILY_NAMES = """
    Adams Álvarez Allen Anderson Bauer Becker Bernard Bianchi Brown Campbell Carter Clark Collins Davies
    Davis Díaz Dubois Dupont Durand Edwards Evans Fernández Ferrari Fischer Garcia García Gómez González
    Gonzalez Green Hall Harris Hernández Hernandez Hoffmann Hughes Jackson Jiménez Johnson Jones
    Kaufmann Khan Klein Kowalski Kumar Lambert Lee Lefebvre Leroy Lewis Lopez López Martinez Martínez
    Meyer Miller Mitchell Moore Moreau Morris Müller Muñoz Murphy Nguyen Novak Patel Pérez Perez Petit
    Phillips Ramírez Richter Roberts Robinson Rodriguez Rodríguez Romero Rossi Roux Ruiz Sánchez Sanchez
    Schmidt Schmitt Schneider Schröder Schulz Schwarz Silva Singh Smith Taylor Thompson Torres Turner
    Wagner Walker Watson Weber Williams Wilson Wright Zimmermann Иванов Иванова Кузнецов Кузнецова
    Петров Петрова Попов Попова Смирнов Смирнова Соколов Соколова""".split()
#: Titles that a family name follows.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
#: What a name follows in salutations, introductions and signatures.
OPENINGS = ["Dear", "Hi", "Hello", "Hallo", "Liebe", "Lieber", "Cher", "Chère", "Bonjour", "Querido", "Querida",
            "Hola", "Estimado", "Estimada", "Уважаемый", "Уважаемая", "my name is", "My name is", "ich heiße",
            "Ich heiße", "mein Name ist", "Mein Name ist", "m'appelle", "me llamo", "Me llamo", "меня зовут",
            "Меня зовут", "egards", "incerely", "Grüßen", "Grüße", "ordialement", "aludos", "уважением"]
#: Words that follow these without being names.
NO_NAMES = ["Sir", "Madam", "All", "Everyone", "Team", "Customer", "Friend", "Friends", "World", "There", "Reader",
            "Colleagues", "Damen", "Herren", "Kunde", "Client", "Cliente", "The", "This", "We", "It", "And", "If",
            "She", "He", "They", "You"]
#: Given names that are places too, and words before which they are meant as places.
PLACES = ["Adrian", "Charlotte", "Florence", "Francisco", "Jordan", "Santiago", "Sofia", "Victoria", "Virginia"]
PLACED = ["in", "In", "of", "under", "Under", "near", "Near", "the", "The", "across", "Across", "throughout", "West"]
#: Words that make a name behind or before them a place's.
PLACE_STARTS = ["San", "Santa", "Santo", "Saint", "Sankt", "St", "Port", "Fort", "Mount"]
PLACE_ENDS = ["Airport", "Avenue", "Bay", "Beach", "Boulevard", "Bridge", "City", "College", "County", "Falls", "Harbor",
              "Harbour", "Hospital", "Island", "Islands", "Museum", "River", "Road", "Square", "Stadium", "Station",
              "Street", "University", "Valley"]
#: Given names that are months too, next to a number.
MONTHS = ["Jan", "April", "June", "August", "Augusto"]
#: Syllables that family names are made of, by script.
SYLLABLES = {
    "Latin": ["bal", "ber", "cor", "dan", "del", "fen", "gar", "hol", "kel", "lan", "mar", "nor", "pel",
              "ros", "tar", "wel"],
    "Cyrillic": ["бар", "вел", "гор", "дам", "жар", "зим", "кал", "лан", "мар", "нов", "пет", "рог",
                 "сол", "тар", "фил", "чер"],
}



def _one_of(words: Iterable[str]) -> str:
    """A pattern for any of the words, which looks at the first letter once."""
    rests = defaultdict(list)
    for word in sorted(words, reverse=True):
        rests[word[0]].append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items())


_NAMES = _one_of(name for names in GIVEN_NAMES.values() for name in names)
_EMAIL = r"[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,5}\.[A-Za-z]{2,24}"
_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
_PHONE = (r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
          r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\.?\w)"
          r"|\+(?=(?:[ .()-]{0,2}\d){8,15}(?!\.?\w))\d{1,3}(?:[ .-]?(?:\(\d{1,4}\) ?)?\d{1,4}){2,6}(?!\.?\w)"
          # National forms: pairs as in France, area codes as in Britain and Germany, and the Russian 8.
          r"|0\d(?:[ .-]?\d\d){4}(?![.-]?\w)"
          r"|(?:0\d{2,4}|\(0\d{2,4}\))[ /-]{1,3}\d{3,4}[ -]?\d{3,4}(?![.-]?\w)"
          r"|8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d(?![.-]?\w)")
_ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
_SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
_ACCOUNT = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
_ADDRESS_6 = (r"(?=[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]{0,34}:)"
              r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
              r"|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])")
_SECRET = (r"AKIA[0-9A-Z]{16}(?!\w)"
           r"|(?i:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?[^\s\"']{6,}")
_END = r"(?![\p{L}\p{N}])"
_NO_PLACE = rf"(?!(?:{_one_of(PLACE_ENDS)}){_END})"
_GIVEN = (rf"(?=\p{{Lu}})(?:{_NAMES}){_END}(?! (?:{_one_of(PLACE_ENDS)}){_END})"
          rf"(?<!(?<!\p{{L}})(?:{'|'.join(PLACE_STARTS)})\.? (?:{_NAMES}))"
          rf"(?<!(?<!\p{{L}})(?:{'|'.join(PLACED)}) (?:{'|'.join(PLACES)}))"
          rf"(?<!\d\.? (?:{'|'.join(MONTHS)}))(?!(?<=(?<!\p{{L}})(?:{'|'.join(MONTHS)}))\.? \d)")
_WORD = r"\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?"
_LEADS = _one_of(OPENINGS)
_NOT = rf"(?!(?:{_one_of(NO_NAMES + TITLES)}){_END})"
#: After a given name or title; after an opening, and after the first name there; before and as a known family name.
_FAMILY = (rf"(?=\p{{Lu}})(?:{_NOT}{_NO_PLACE}(?<=[\p{{L}}.]\s)(?<=(?:{_NAMES}|(?:{_one_of(TITLES)})\.?)\s){_WORD}"
           rf"|{_NOT}(?<=[\p{{L}},]\s{{1,2}})(?<=(?:{_LEADS}),?\s{{1,2}}){_WORD}"
           rf"|(?<=\p{{L}} )(?<=(?:{_LEADS}),?\s{{1,2}}{_NOT}\p{{Lu}}\p{{L}}{{1,30}} ){_WORD}"
           rf"|(?<=\p{{L}} )(?<=(?<!\p{{L}})\p{{Lu}}\p{{L}}{{1,30}} )(?:{_one_of(FAMILY_NAMES)}){_END}"
           rf"|{_NOT}\p{{Lu}}\p{{L}}+(?= (?:{_one_of(FAMILY_NAMES)}){_END}))")

#: Everything that may be personal, where no word or number is going on.
PERSONAL = (r"(?<![\p{L}\p{N}_+])(?:" +
            "|".join([_EMAIL, _CARD, _PHONE, _SOCIAL, _ADDRESS, _ADDRESS_6, _ACCOUNT, _SECRET, _GIVEN, _FAMILY]) + ")")


def _kind(value: Column) -> Column:
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.split(value, r"\.")
    return (F.when(value.contains("@") & whole(_EMAIL), "email")
            .when(whole(_ADDRESS), F.when(F.forall(octets, lambda o: o.cast("int") <= 255), "address"))
            .when(whole(_ADDRESS_6), "address 6")
            .when(whole(_SECRET), "secret")
            .when(whole(_SOCIAL), "social")
            .when(whole(_ACCOUNT), F.when(_account_rest(value) == 1, "account"))
            .when(whole(_CARD) & (_luhn_sum(F.regexp_replace(value, r"\D", "")) % 10 == 0), "card")
            .when(whole(_PHONE), "phone")
            .when(whole(_GIVEN), "given")
            .when(value.rlike(r"^\p{L}"), "family"))


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled and its own digits summed."""
    def worth(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)


def _account_rest(account: Column) -> Column:
    """An account number's rest by 97, which is 1 if its check digits are right; letters count from 10 on."""
    signs = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(signs, F.lit(5)), F.left(signs, F.lit(4)))

    def longer(rest: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), rest * 10 + sign.cast("int")).otherwise(
            rest * 100 + F.ascii(sign) - 55) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), longer)


def _byte(digest: Column, i: Column | int) -> Column:
    """The i-th byte of a digest in hex, 0 to 255; after the last comes the first again."""
    place = (i if isinstance(i, Column) else F.lit(i)) % 64
    return F.conv(F.substr(digest, place * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _scrambled(value: Column, digest: Column, digits: int = 10) -> Column:
    """Other letters and digits in the place of those given; case and all other signs stay.

    With ``digits`` below 10, the smallest digits aren't used.  Hexadecimal stays so.
    """
    letters = F.when(value.rlike(r"^(?:[0-9a-f]+|[0-9A-Fa-f:]*:[0-9A-Fa-f:]*)$"), 6).otherwise(26)

    def other(sign: Column, i: Column) -> Column:
        byte = _byte(digest, i)
        return (F.when(sign.between("0", "9"), (byte % digits + (10 - digits)).cast("string"))
                .when(sign.between("a", "z"), F.char(byte % letters + ord("a")))
                .when(sign.between("A", "Z"), F.char(byte % letters + ord("A"))).otherwise(sign))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _family_name(value: Column, digest: Column) -> Column:
    """A family name of syllables, in the script of the one given and with its gender's ending."""
    def of(script: str, ending: Column) -> Column:
        known = F.array(*map(F.lit, SYLLABLES[script]))
        syllables = F.transform(F.sequence(F.lit(1), longer), lambda i: F.get(
            known, _byte(digest, i) % len(SYLLABLES[script])))
        return F.concat(F.initcap(F.array_join(syllables, "")), ending)
    longer = F.greatest(F.lit(3), F.floor(F.length(value) / 3).cast("int") + 1)
    feminine = value.rlike("[ая]$")
    return F.when(value.rlike(r"^\p{IsCyrillic}"), of("Cyrillic", F.when(feminine, "ова").otherwise("ов"))
                  ).otherwise(of("Latin", F.lit("")))


def _given_names(key: str) -> Column:
    """Each given name's replacement: another one of its list, and no two share one."""
    pairs = []
    for kind, names in GIVEN_NAMES.items():
        order = sorted(names, key=lambda n: hashlib.sha256(f"{key} {kind} {n}".encode()).digest())
        pairs += zip(order, order[1:] + order[:1])
    return F.create_map(*[F.lit(name) for pair in pairs for name in pair])


def _surrogate(kind: Column, value: Column, digest: Column) -> Column:
    """A made-up value of the same kind and format, drawn by the digest."""
    octets = F.transform(F.split(value, r"\."), lambda o, i: (
        F.when(F.length(o) == 3, _byte(digest, i) % 156 + 100)
        .when(F.length(o) == 2, _byte(digest, i) % 90 + 10).otherwise(_byte(digest, i) % 10)).cast("string"))
    domain = F.concat(_scrambled(F.lit("zzzzzz"), F.substr(digest, F.lit(65), F.lit(64))), F.element_at(
        F.array(*map(F.lit, (".example.com", ".example.net", ".example.org"))), _byte(digest, 63) % 3 + 1))
    card = F.concat(F.left(value, F.lit(1)), _scrambled(F.substr(value, F.lit(2), F.length(value) - 2), digest))
    check = (10 - _luhn_sum(F.concat(F.regexp_replace(card, r"\D", ""), F.lit("0"))) % 10) % 10
    account = F.concat(F.left(value, F.lit(2)), F.lit("00"), _scrambled(F.substr(value, F.lit(5)), digest))
    account = F.concat(F.left(account, F.lit(2)), F.lpad((98 - _account_rest(account)).cast("string"), 2, "0"),
                       F.substr(account, F.lit(5)))
    kept = F.regexp_extract(value, r"^(?:AKIA|.*?[=:]\s*[\"']?|\+\d{1,3}(?!\d)|\+\d|\(?0)", 0)
    rest = F.substr(value, F.length(kept) + 1, F.length(value))
    return (F.when(kind == "email", F.concat(_scrambled(F.substring_index(value, "@", 1), digest), F.lit("@"), domain))
            .when(kind == "address", F.array_join(octets, "."))
            .when(kind == "address 6", _scrambled(value, digest, digits=9))
            .when(kind == "social", _scrambled(value, digest, digits=8))
            .when(kind == "account", account)
            .when(kind == "card", F.concat(card, check.cast("string")))
            .when(kind == "secret", F.concat(kept, _scrambled(rest, digest)))
            .when(kind == "phone", F.concat(kept, _scrambled(rest, digest, digits=8)))
            .when(kind == "family", _family_name(value, digest)))


def _digest(key: str, kind: Column, value: Column, attempt: Column | None = None) -> Column:
    parts = [F.lit(key), kind, value] + ([attempt.cast("string")] if attempt is not None else [])
    return F.sha2(F.concat_ws("\u0001", *parts), 512)


def _redrawn(values: DataFrame, key: str) -> DataFrame:
    """New surrogates (``digest``, ``surrogate``) for the values whose first draw isn't theirs alone.

    A surrogate is drawn again while another value has it too, or while it is itself a
    value that occurs somewhere.  Later draws have more to choose from: any address of
    four times three digits, longer family names, and in the end longer numbers.
    """
    values = values.withColumn("attempt", F.lit(0))
    real = values.select(F.col("digest").alias("real"))
    while True:
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "digest"))
        judged = (values.withColumn("rank", rank)
                  .join(real, _digest(key, F.col("kind"), F.col("surrogate")) == F.col("real"), "left")
                  .withColumn("clash", (F.col("rank") > 1) | F.col("real").isNotNull()))
        again = F.col("attempt") + F.col("clash").cast("int")
        like = (F.when(F.col("kind") == "address", "100.100.100.100")
                .when(F.col("kind") == "address 6", ":".join(["1000"] * 8))
                .when(F.col("kind").isin("phone", "secret", "social") & (again > 5), F.concat("surrogate", F.lit("0")))
                .otherwise(F.col("surrogate")))
        drawn = _surrogate(F.col("kind"), like,
                           _digest(key, F.col("kind"), F.col("digest"), again))
        values = staged(judged.select(
            "digest", "kind", F.when(F.col("clash"), drawn).otherwise(F.col("surrogate")).alias("surrogate"),
            again.alias("attempt"), "clash"), "surrogates")
        if values.where("clash").isEmpty():
            return values.where("attempt > 0").select("digest", "surrogate")
        values = values.drop("clash")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Every text with its personal data replaced: ``doc_id``, ``text``, ``n_replaced``.

    Replaced are email addresses, phone and card numbers (with a valid check digit), IPv4
    and IPv6 addresses, American social security numbers, bank accounts (IBAN with valid check
    digits), access keys and passwords, and names: given names of GIVEN_NAMES, unless the
    words around them make them places or months, family names after these or after a title, capitalised pairs that end in one of
    FAMILY_NAMES, and names in salutations, introductions and signatures.  Other
    capitalised pairs stay, as most are places and organisations.  A surrogate has the kind, script,
    gender and format of what it stands for.  It depends on the value and the key only,
    so that equal values have equal surrogates in all documents, and different values
    have different ones: clashes are looked for over the whole corpus and drawn again.
    Working tables hold keyed digests of the values, never the values.  The key is part
    of the query plan; keep plans and event logs as safe as the key.

    Null texts come back empty, and texts without personal data stay as they are.  Rows
    without a doc_id, and rows that repeat one, are treated like any other.  An empty
    table gives an empty result.
    """
    found = F.transform(F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)), lambda v: F.struct(
        v.alias("value"), _kind(v).alias("kind")))
    keyed = F.transform("found", lambda m: F.struct(
        m["value"].alias("value"), m["kind"].alias("kind"), _digest(key, m["kind"], m["value"]).alias("digest")))
    texts = texts_of(docs).select("doc_id", "text", found.alias("found")).select("doc_id", "text", keyed.alias("found"))
    # Where a digest can't be found by the document's id, its text finds it.
    owner = F.coalesce("doc_id", F.xxhash64("text"))
    mentions = staged(
        texts.select(owner.alias("owner"), F.explode("found").alias("m"))
        .where("m.kind is not null and m.kind <> 'given'").select("owner", "m.digest", "m.kind", _surrogate(
            F.col("m.kind"), F.col("m.value"), F.col("m.digest")).alias("surrogate")), "mentions")
    redrawn = _redrawn(mentions.select("digest", "kind", "surrogate").distinct(), key)
    changes = staged(mentions.select("owner", "digest").distinct().join(redrawn, "digest").groupBy("owner").agg(
        F.map_from_entries(F.collect_list(F.struct("digest", "surrogate"))).alias("changes")), "changes")

    given = _given_names(key)

    def replaced(m: Column) -> Column:
        return F.coalesce(F.element_at("changes", m["digest"]), F.element_at(given, m["value"]),
                          _surrogate(m["kind"], m["value"], m["digest"]), m["value"])

    pieces = F.split("text", PERSONAL, -1)
    joined = F.array_join(F.zip_with(pieces, F.transform("found", replaced), lambda gap, new: F.concat(
        gap, F.coalesce(new, F.lit("")))), "")
    return texts.join(changes, owner == F.col("owner"), "left").select(
        "doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.size(F.filter("found", lambda m: m["kind"].isNotNull())).cast("long").alias("n_replaced"))
