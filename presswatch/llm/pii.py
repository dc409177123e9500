"""Personal data replaced by surrogates.

Names after a form of address or with a common given name, their bare mentions in
the same document, e-mail addresses, telephone, card and account
numbers, IP addresses and secrets are found by pattern. A secret key decides what
replaces each of them: a value of the same kind, gender, script and format, the
same one wherever the entity occurs. Two entities never share a surrogate, and no
surrogate equals a value that occurs in the documents: those that would are drawn
again.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

from presswatch.llm.support import join_by_size, saved

#: An apostrophe belongs to a name like O'Brien, but not the one of a possessive ending.
_WORD = r"\p{Lu}(?:\p{L}|['’](?=\p{L}{2})){1,30}+"
#: Capitalised German nouns that can follow a name.
_NOUN = (r"(?:Kaffee|Tee|Wasser|Geld|Blumen|Brot|Kuchen|Post|Briefe?|Buch|Bücher|Auto|Haus|Hilfe|Angst|Recht|Zeit|Anfang|Ende|Mitte|Montag|Dienstag|Mittwoch|Donnerstag|Freitag|Samstag|Sonntag"
         r"|Euro|Prozent|Uhr|Fragen?|Antwort|Unterlagen|Akten?|Bescheid|Dank|Glück|Mut|Platz|Druck|Kritik|Vorwürfe|\p{L}+(?:ung|ungen|heit|keit|schaft|tion|tät|nis))(?!\p{L})")
_NAME, _MORE = rf"{_WORD}(?:-{_WORD})?", rf"(?: (?!{_NOUN}){_WORD}(?:-{_WORD})?)"
#: Forms of address before a man's, a woman's and anybody's name.
MALE, FEMALE = "Mr|Mister|Sir|Herrn?|Señor|Don|Monsieur|Signore?|Господин", "Mrs|Ms|Miss|Madam|Lady|Frau|Fräulein|Señora|Señorita|Doña|Madame|Mme|Mademoiselle|Mlle|Signora|Госпожа"
TITLES = rf"(?:{MALE}|{FEMALE}|Mx|Dr|Doctor|Doktor|Prof|Professor|Professorin|Доктор|Профессор)\.? "
#: Given names that show a name without a title.
MEN = ("Adam|Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Bernd|Brian|Carlos|Christian|Christopher|Daniel|David|Dieter|Edward|Eric|Fernando|Florian|François|Franz|George|Giovanni|Günter|Hans|Heinz|Henry|Jacques|James"
       "|Jan|Jean|Johann|Johannes|John|José|Joseph|Juan|Jürgen|Karl|Kevin|Klaus|Lukas|Manfred|Marco|Mario|Markus|Martin|Matthew|Matthias|Michael|Miguel|Mohammed|Nicholas|Patrick|Paul|Pedro|Peter|Philip|Pierre|Richard|Robert"
       "|Sebastian|Simon|Stefan|Stephen|Steven|Thomas|Timothy|Tobias|Walter|Werner|William|Wolfgang|Александр|Алексей|Андрей|Борис|Владимир|Дмитрий|Иван|Михаил|Николай|Павел|Сергей")
WOMEN = ("Alice|Amanda|Andrea|Angela|Anna|Anne|Barbara|Birgit|Carmen|Catherine|Christina|Christine|Claudia|Elena|Elisabeth|Elizabeth|Emily|Emma|Eva|Françoise|Gabriele|Hannah|Helen|Helga|Ingrid|Isabel|Isabelle|Jane|Jennifer"
         "|Jessica|Julia|Karen|Karin|Katharina|Laura|Linda|Lisa|Lucia|Margaret|Maria|Marie|Martina|Mary|Michelle|Monika|Nancy|Nicole|Patricia|Petra|Rebecca|Renate|Sabine|Sandra|Sarah|Sophie|Stephanie|Susan|Susanne|Teresa|Ursula"
         "|Анна|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна")
#: Surnames after which a German name has ended.
_ENDS = "Müller|Schmidt|Schneider|Fischer|Weber|Meyer|Wagner|Becker|Schulz|Hoffmann|Schäfer|Koch|Bauer|Richter|Klein|Wolf|Schröder|Neumann|Schwarz|Zimmermann|Braun|Krüger|Hofmann|Hartmann|Lange|Gruber|Huber|Steiner|Moser|Mayer|Maier|Hofer|Berger|Fuchs|Eder"
#: Digits of a telephone number after the country code, where all numbers of the country have as many.
DIGITS = {
    8: "45|47|65|37[01]|85[23]", 9: "3[34]|4[18]|61|351|380|42[01]", 10: "1|7|44|5[27]|9[0128]",
}
#: International telephone numbers. Elsewhere groups count up to 11 digits, and beyond only for a long last group: a
#: year or an address that follows isn't part of the number.
_PHONE = r"\+(?:" + "|".join(
    [rf"(?:{codes})(?:[ .-]?\(0\))?(?:[ .-]?\(?\d\)?){{{n}}}(?![\p{{L}}\d]|\.\d)" for n, codes in DIGITS.items()]
    + [rf"\d{{1,3}}(?:{sep}\d{{1,8}}){{2,5}}(?<=\d{{4}})(?![\p{{L}}\d]|{sep}\d)" for sep in ("-", r"\.")]
    + [r"\d{1,3}(?:[ .-]?\(?\d\)?){12,14}(?<=\d{7})(?![\p{L}\d]|\.\d)", r"\d{1,3}(?:[ .-]?\(?\d\)?){5,11}(?![\p{L}\d]|\.\d)"]) + ")"
#: Kinds of entities and their patterns; where two fit, the first counts.
PATTERNS = {
    "secret": r"""(?i:\b(?:password|passwd|pwd|token|secret|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[A-Za-z0-9+/_-]{8,}+""",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "number": rf"(?<![\p{{L}}\d+])(?:{_PHONE}|" r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{3}-\d{2}-\d{4}"
              r"|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?)(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{TITLES})+(?:(?:{_ENDS})(?![\p{{L}}-])|{_NAME}{_MORE}{{0,2}})|(?:(?:{MEN}|{WOMEN}) ){{1,2}}(?!{_NOUN}){_NAME})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Surrogate names by script: given names of men and of women, starts and ends of surnames.
NAMES = {
    "latin": ("Adam Daniel David Leon Martin Oscar Robin Simon Thomas Victor", "Alice Anna Clara Eva Julia Laura Maria Nora Sara Vera",
              "Ash Bern Cal Dal Fair Hart Kes Lin Mar Nor Ros Stan Thorn Wal Wes", "berg by dale ford holm ler ley man mer ner son ton well wick worth"),
    "cyrillic": ("Антон Борис Виктор Иван Леонид Максим Олег Павел", "Алла Анна Вера Дарья Елена Нина Ольга Софья",
                 "Анд Бел Вол Гор Зим Кар Лес Мор Нев Сав", "енко ин ов овский ский"),
}
#: Draws before a name or an address gets longer, and then with every draw: there are always enough.
DRAWS = 4


def _digest(*parts: Column | str) -> Column:
    """A number from 0 that only the key's holder can tell, for each set of parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\0", F.lit("surrogate"), *(F.col(p) if isinstance(p, str) else p.cast("string") for p in parts)), 256), 1, 15), 16, 10).cast("long")


def _pick(values: str, *parts) -> Column:
    words = values.split()
    return F.element_at(F.array(*map(F.lit, words)), (_digest(*parts) % len(words) + 1).cast("int"))


def _same_format(value: Column, keep: int = 0) -> Column:
    """``value`` with every digit and Latin letter after the first ``keep``
    characters redrawn; letters keep their case, and hex digits stay hex digits."""
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def redraw(char: Column, i: Column) -> Column:
        n = _digest("secret", "kind", "entity", "draw", i)
        letter = F.chr(n % F.when(hexadecimal, 6).otherwise(26) + 97)
        return F.when(i < keep, char).when(char.rlike("[0-9]"), (n % 10).cast("string")).when(char.rlike("[a-z]"), letter).when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(F.when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), redraw), "")


def _surrogate() -> Column:
    """What replaces ``entity`` of ``kind`` at this ``draw``."""
    made, entity = F.lit(None).cast("string"), F.col("entity")
    seeds = ("secret", "kind", "entity", "draw")
    grows = F.col("draw") >= DRAWS
    for script, (men, women, starts, ends) in NAMES.items():
        more = F.array_join(F.transform(F.sequence(F.lit(DRAWS), F.col("draw")), lambda i: F.lower(_pick(starts, *seeds, i))), "")
        surname = F.concat(_pick(starts, *seeds, F.lit("start")), F.when(grows, more).otherwise(""), _pick(ends, *seeds, F.lit("end")))
        second = F.when(grows, F.concat(F.lit("-"), surname)).otherwise("")
        for kind, name in (("male", F.concat(_pick(men, *seeds), second)), ("female", F.concat(_pick(women, *seeds), second)), ("surname", surname)):
            made = F.when(F.col("kind") == f"{kind} {script}", name).otherwise(made)
    longer = F.when(grows, F.pow(F.lit(10), F.least(F.col("draw") - DRAWS + 1, F.lit(17))).cast("long"))
    extra = F.coalesce((_digest(*seeds, F.lit("extra")) % longer).cast("string"), F.lit(""))
    host = F.concat(F.lit("mail"), (_digest(*seeds, F.lit("host")) % 1000).cast("string"), F.lit(".example.org"))
    octet = [(_digest(*seeds, F.lit(i)) % 254 + 1).cast("string") for i in range(4)]
    return (F.when(F.col("kind") == "email", F.concat(_same_format(F.substring_index(entity, "@", 1)), extra, F.lit("@"), host))
            .when(F.col("kind") == "ip", F.concat_ws(".", *octet))
            .when(F.col("kind") == "number", _same_format(entity, keep=1))
            .when(F.col("kind") == "secret", _same_format(entity))
            .otherwise(made))


def _part(kind: Column, entity: Column, raw: Column) -> Column:
    return F.named_struct(F.lit("kind"), kind.cast("string"), F.lit("entity"), entity.cast("string"), F.lit("raw"), raw)


def _name_parts(match: Column) -> Column:
    """Title, given names and surname of a match of the name pattern, or one bare surname."""
    nothing = F.lit(None)
    title = F.regexp_extract(match, f"^(?:{TITLES})*", 0)
    names = F.regexp_replace(match, f"^(?:{TITLES})+", "")
    man = F.when(title.rlike(rf"(?:^| )(?:{MALE})[. ]"), True).when(title.rlike(rf"(?:^| )(?:{FEMALE})[. ]"), False).otherwise(names.rlike(f"^(?:{MEN}) "))
    script = F.when(names.rlike(r"^\p{IsCyrillic}"), " cyrillic").otherwise(" latin")
    given, surname = F.regexp_replace(names, r" ?\S+$", ""), F.substring_index(names, " ", -1)
    last = _part(F.concat(F.lit("surname"), script), F.lower(surname), surname)
    first = _part(F.concat(F.when(man, "male").otherwise("female"), script), F.lower(given), given)
    return F.when(names.contains(" "), F.array(_part(nothing, nothing, title), first, _part(nothing, nothing, F.lit(" ")), last)).otherwise(F.array(_part(nothing, nothing, title), last))


def _people(matches: Column) -> Column:
    """Given names and surnames among a document's matches, as parts."""
    full = F.filter(matches, lambda m: m.rlike(f"^(?:{PATTERNS['name']})$"))
    return F.filter(F.flatten(F.transform(full, _name_parts)), lambda p: p["kind"].isNotNull())


def _parts(match: Column, known: Column) -> Column:
    """The parts of a match in order: ``kind`` (null: stays), ``entity`` (its
    plain form, equal for all ways of writing it) and ``raw``. ``known`` is the
    part that a bare name stands for."""
    nothing = F.lit(None)
    lead = F.regexp_extract(match, r"""^[^=:]*[=:]\s*["']?""", 0)
    value = F.regexp_replace(match, r"""^[^=:]*[=:]\s*["']?""", "")
    return (F.when(match.rlike(f"^(?:{PATTERNS['secret']})$"), F.array(_part(nothing, nothing, lead), _part(F.lit("secret"), value, value)))
            .when(match.contains("@"), F.array(_part(F.lit("email"), F.lower(match), match)))
            .when(match.rlike(f"^(?:{PATTERNS['ip']})$"), F.array(_part(F.lit("ip"), match, match)))
            .when(match.rlike(r"\d"), F.array(_part(F.lit("number"), F.regexp_replace(match, r"\D", ""), match)))
            .when(known.isNotNull(), F.array(known))
            .otherwise(_name_parts(match)))


def _drawn(entities: DataFrame, secret: str) -> DataFrame:
    """``kind``, ``entity`` and its ``surrogate``, all distinct within a kind."""
    taken, left, done = entities.select("kind", F.col("entity").alias("plain")), entities.withColumn("draw", F.lit(0)), None
    while True:
        drawn = saved(left.withColumn("secret", F.lit(secret)).withColumn("surrogate", _surrogate()).withColumn("plain", F.lower("surrogate")).drop("secret"))
        free = drawn.join(taken, ["kind", "plain"], "left_anti").groupBy("kind", "plain").agg(F.min("entity").alias("entity"))
        won = saved(drawn.join(free, ["kind", "plain", "entity"]).select("kind", "entity", "surrogate", "plain"))
        done = won if done is None else done.union(won)
        left = drawn.join(won, ["kind", "entity"], "left_anti").select("kind", "entity", (F.col("draw") + 1).alias("draw"))
        if left.isEmpty():
            return done.drop("plain")
        taken = taken.union(won.select("kind", "plain"))


def _written_like(raw: Column, digits: Column) -> Column:
    """``digits`` in the format of ``raw``."""
    nth = lambda i: F.length(F.regexp_replace(F.substring(raw, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(raw, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, nth(i), F.lit(1))).otherwise(c)), "")


def with_surrogates(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in the column ``text`` replaced.

    All rows and columns stay, and so does all other text. Null and empty texts
    stay as they are, and an empty table stays empty. There is a surrogate for every
    entity, however many a text or the table holds. The same ``secret`` gives the same
    surrogates for the same documents.
    """
    columns = docs.columns
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(text).alias("t"))
    packed = packed.withColumn("matches", F.regexp_extract_all("t", F.lit(ANY), F.lit(0)))
    packed = packed.withColumn("people", F.when(F.size("matches") > 0, _people(F.col("matches"))))
    # Names found in a document also count without a title there, the longest first.
    names = F.array_join(F.reverse(F.array_sort(F.array_distinct(F.col("people.raw")))), "|")
    packed = packed.withColumn("bare", F.when(F.size("people") > 0, F.concat(F.lit(r"|(?<!\p{L})(?:"), names, F.lit(r")(?=s?(?!\p{L}))")))).drop("people")
    with_bare = F.concat(F.lit(ANY), F.col("bare"))
    packed = packed.withColumn("matches", F.when(F.col("bare").isNotNull(), F.regexp_extract_all("t", with_bare, F.lit(0))).otherwise(F.col("matches")))
    # A list of matches is known by its hash, so that no row but its own carries it.
    packed = packed.withColumn("key", F.when(F.size("matches") > 0, F.sha2(F.array_join("matches", "\0"), 256)))
    lists = saved(packed.where("key is not null").select("key", "matches").dropDuplicates(["key"]))
    people = lists.select("key", F.explode(_people(F.col("matches"))).alias("known")).groupBy("key", F.col("known.raw").alias("match")).agg(F.min("known").alias("known"))
    parts = lists.select("key", F.posexplode("matches").alias("at", "match")).join(people, ["key", "match"], "left")
    parts = saved(parts.select("key", "at", F.posexplode(_parts(F.col("match"), F.col("known"))).alias("k", "part")).select("key", "at", "k", "part.*"))
    found = _drawn(saved(parts.where("kind is not null").select("kind", "entity").distinct()), secret)
    written = F.when(F.col("kind") == "number", _written_like(F.col("raw"), F.col("surrogate"))).otherwise(F.coalesce("surrogate", "raw"))
    fixed, drawn = parts.where("kind is null").withColumn("surrogate", F.lit(None).cast("string")), parts.where("kind is not null").join(found, ["kind", "entity"])
    replaced = drawn.unionByName(fixed).groupBy("key", "at").agg(F.sort_array(F.collect_list(F.struct("k", written.alias("new")))).alias("p"))
    replaced = replaced.select("key", F.struct("at", F.array_join("p.new", "").alias("new")).alias("p"))
    news = saved(replaced.groupBy("key").agg(F.sort_array(F.collect_list("p"))["new"].alias("news")))
    # Texts without a match get keys of their own, so that they spread evenly.
    keyed = packed.withColumn("key", F.coalesce("key", F.xxhash64("t", F.lit("none")).cast("string")))
    joined = join_by_size(keyed, news, "key", "left", F.size("news"))
    between = F.when(F.col("bare").isNotNull(), F.split("t", with_bare, -1)).otherwise(F.split("t", ANY, -1))
    rebuilt = F.array_join(F.zip_with("between", "news", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    result = joined.withColumn("between", F.when(F.col("news").isNotNull(), between)).withColumn("t", F.when(F.col("between").isNotNull(), rebuilt).otherwise(F.col("t")))
    return result.select(*(F.col("t").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns))


def surrogate_key(spark) -> str:
    """The session setting ``presswatch.surrogate.key``; without it, every run
    draws a key of its own, and surrogates differ between runs."""
    return spark.conf.get("presswatch.surrogate.key", None) or secrets.token_hex(32)


def documents_with_surrogates(spark, folder: str) -> DataFrame:
    """The ``documents`` table without personal data."""
    return with_surrogates(spark.read.parquet(f"{folder}/documents.parquet"), surrogate_key(spark))
