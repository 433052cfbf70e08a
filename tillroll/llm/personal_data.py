"""Regex patterns for detecting personal data (PII), and the names and alphabets used to generate surrogates."""

# Common given names by script and gender. Names that are also everyday words, such as Mark or Rose, are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia
        Patricia Priya Sabine Sarah Sofia Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward George Hans Henry Jacques James
        Javier John Jose Joseph Juan Kevin Klaus Luis Manuel Matthew Michael Mohammed Nicolas Oliver Paul Peter Pierre
        Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics. Any capitalized word that follows one is treated as a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
# Surname suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = (
    "ski ska ová son dóttir ов ова ев ева ин ина ский ская ος ου ης".split()
)


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement characters for each regex character class. The first matching class applies.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"[\p{IsHiragana}\p{IsKatakana}]": _char_range("か", "も"),
    r"\p{IsHangul}": _char_range("가", "갛"),
    r"\p{IsHan}": _char_range("一", "乙"),
    r"\p{L}": "bdfghklmnprstvz",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}_.+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_LEFT_BOUNDARY = r"(?<![\p{L}\d])(?<!\d[.,-])"
_RIGHT_BOUNDARY = r"(?![\p{L}\d]|[.,-]\d)"

# Java regexes by entity type. The first matching pattern applies. Card check digits are not validated.
PATTERNS = {
    "email": rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    "ip": rf"{_LEFT_BOUNDARY}(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "card": rf"{_LEFT_BOUNDARY}(?:\d{{15,16}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_RIGHT_BOUNDARY}",
    "ssn": rf"{_LEFT_BOUNDARY}\d{{3}}-\d{{2}}-\d{{4}}{_RIGHT_BOUNDARY}",
    "phone": (
        rf"{_LEFT_BOUNDARY}(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{3}}[ .-])\d{{3,4}}[ .-]\d{{4}}"
        rf"|\+\d(?:[ .-]?\d){{8,14}}){_RIGHT_BOUNDARY}"
    ),
}

CAPITALIZED_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{Lu}\p{L}++(?!\p{N})"

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"
# Matches a title or known given name followed by a surname. A given name that is simply repeated doesn't match.
PERSON_PATTERN = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<![\p{L}\p{N}])"
    rf"(?:(?:{'|'.join(TITLES)})\.?(?: {_NAME_PATTERN}){{1,2}}"
    rf"|({_GIVEN_NAME_PATTERN})(?! \1(?!\p{{L}}))(?: (?:{_GIVEN_NAME_PATTERN}|\p{{Lu}}\.))? {_NAME_PATTERN})"
)
