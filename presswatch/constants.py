"""Literal values the analysis depends on: patterns, word lists and defaults.

Patterns are Java regular expressions (Spark's dialect). Every operator takes
these as keyword defaults, so a study with other keywords or another site only
passes different values.
"""

# Substring that marks a live-ticker link on the news site.
LIVE_MARKER = "jetzt/livebericht"

# Notice left where an image was removed: the literal text plus any one
# character that is not a newline (so "VERFÜGBAR." and "VERFÜGBAR!" both go).
PLACEHOLDER = "BILD NICHT MEHR VERFÜGBAR[^\n]"

# Photo credit through its newline: an optional run of 'w' and a hyphen, then
# "Foto: " or "FOTO: ", the rest of the line and the newline itself.
CREDIT = "(?:w*-)?(?:Foto|FOTO): [^\n]*\n"

# A line is noise when it is empty, mentions a picture gallery or is a
# separator of four asterisks.
NOISE_SUBSTRINGS = ("Galerie", "****")

# A line counts as a sentence (not a headline) when it holds one of these.
SENTENCE_MARKS = (".", ":", "!")

# Paragraphs shorter than this many characters (before squishing) are dropped.
MIN_PARAGRAPH_LENGTH = 50

# Topic stems: a paragraph is about the judiciary when its lower-cased text
# contains any of them as a plain substring.
TOPIC_STEMS = (
    "anwalt", "richt", "recht", "vfgh", "gerich", "verfassung",
    "justiz", "wksta", "behörde", "institution", "bia", "ksta",
)

# Case-sensitive attack cues that define the enriched sampling stratum.
CUE_STEMS = ("Angriff", "Attack", "angegrif", "attack")

# Classes offered to human coders, in the order they are shown.
HANDCODE_CLASSES = (
    "Staatsanwalt", "WKstA", "Gericht", "VfGH", "Justiz", "Richter", "Andere", "Keine",
)

# Hand-coded values that mean "no attack".
HANDCODE_NEGATIVES = ("", "Keine")

# The only review answer that confirms an attack.
REVIEW_POSITIVE = "yes"

# Model answer to verdict: "yes" right after answer 2) or 3), or "ja"/"Ja"
# anywhere in the answer.
VERDICT = r"(?U)[23]\)\s?[yY]es|[jJ]a"

# Stricter reading: answer 2) or 3) (not part of a longer number) followed by
# "ja" or "yes" as a whole word, in any case.
VERDICT_STRICT = r"(?iU)(?:^|\D)[23]\)\s*(?:ja|yes)\b"

# The four questions of the classification prompt, by answer number:
# criticism of the judiciary, attack on it, considering not to recognise a
# court decision, and discussion of a past attack.
QUESTIONS = (
    (2, "criticism"),
    (3, "attack"),
    (4, "non_recognition"),
    (5, "past_attack"),
)

# First word of an answer that means yes or no (compared in lower case).
ANSWER_YES = ("ja", "yes")
ANSWER_NO = ("nein", "no")

# Review window for human checks of positive articles (zone-free, exclusive).
REVIEW_START = "2015-01-01 00:00:00"
REVIEW_END = "2022-01-01 00:00:00"

# Sampling design of the gold set.
SAMPLE_SEED = 85
N_CUE = 500
N_REST = 1500

# Search site and model defaults.
SEARCH_BASE_URL = "https://www.tagblatt.example/search"
DEFAULT_MODEL = "gpt-3.5-turbo"
DEFAULT_TEMPERATURE = 0.0
DEFAULT_PRESENCE_PENALTY = -2.0

# Stands for a field that a scraped page lacks.
MISSING_FIELD = "NA"

# Default system prompt: asks four numbered questions about politicians
# criticising or attacking the judiciary; each answer starts with its number
# and "ja" or "nein", followed by one sentence of reasoning.
DEFAULT_PROMPT = (
    "Sie erhalten einzelne Absätze aus Zeitungsartikeln. Beantworten Sie bitte: "
    "2) Kritisieren Politikerinnen oder Politiker in diesem Absatz die Justiz, "
    "etwa Gerichte, den Verfassungsgerichtshof, die Staatsanwaltschaft oder "
    "Richter? Die Anfechtung eines Gesetzes gilt nicht als Kritik. "
    "3) Greifen Politikerinnen oder Politiker die Justiz an? "
    "4) Erwägen Politikerinnen oder Politiker, ein Urteil nicht anzuerkennen? "
    "5) Wird ein früherer Angriff auf die Justiz besprochen? "
    "Beginnen Sie jede Antwort mit ihrer Nummer und 'ja' oder 'nein' und "
    "begründen Sie sie in einem Satz."
)

# Month names and abbreviations (German, Austrian and English) to month number.
MONTHS = {
    "januar": 1, "jänner": 1, "jaenner": 1, "january": 1, "jan": 1, "jän": 1,
    "februar": 2, "feber": 2, "february": 2, "feb": 2,
    "märz": 3, "maerz": 3, "march": 3, "mär": 3, "mar": 3, "mrz": 3,
    "april": 4, "apr": 4,
    "mai": 5, "may": 5,
    "juni": 6, "june": 6, "jun": 6,
    "juli": 7, "july": 7, "jul": 7,
    "august": 8, "aug": 8,
    "september": 9, "sep": 9, "sept": 9,
    "oktober": 10, "october": 10, "okt": 10, "oct": 10,
    "november": 11, "nov": 11,
    "dezember": 12, "december": 12, "dez": 12, "dec": 12,
}

# HTML elements that end a line of rendered text.
BLOCK_TAGS = ("p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "figure", "figcaption")

# Institutions of the judiciary, and the lower-case text that mentions each.
INSTITUTIONS = {
    "Staatsanwalt": ("staatsanwalt",),
    "WKstA": ("wksta",),
    "Gericht": ("gericht",),
    "VfGH": ("vfgh", "verfassungsgericht"),
    "Justiz": ("justiz",),
    "Richter": ("richter",),
}
