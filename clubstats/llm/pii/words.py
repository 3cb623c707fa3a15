"""Gazetteers and context keywords for PII detection in English, French, German and Spanish."""

# Honorifics that precede a name.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Mlle", "Herr", "Frau", "Sr", "Sra")

# Common given names.
GIVEN_NAMES = (
    "Ahmed",
    "Alice",
    "Anna",
    "Antonio",
    "Barbara",
    "Carlos",
    "Carmen",
    "Claire",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Emma",
    "Fatima",
    "François",
    "Hans",
    "Isabel",
    "James",
    "Jane",
    "Javier",
    "Jean",
    "Jennifer",
    "John",
    "José",
    "Juan",
    "Julia",
    "Jürgen",
    "Klaus",
    "Laura",
    "Linda",
    "Lucía",
    "Maria",
    "María",
    "Marie",
    "Mary",
    "Michael",
    "Miguel",
    "Olga",
    "Patricia",
    "Paul",
    "Peter",
    "Pierre",
    "Priya",
    "Richard",
    "Robert",
    "Sabine",
    "Sarah",
    "Sophie",
    "Stefan",
    "Susan",
    "Thomas",
    "Ursula",
    "William",
    "Wolfgang",
)

# Street types that follow or precede the street name.
STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
STREET_PREFIXES = ("Rue", "Calle", "Avenida", "Allee")

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Keywords that typically precede each kind of PII. The "harmless" keywords precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "name": ("name", "signed", "contact", "dear", "regards", "nom", "nombre"),
    "address": ("address", "adresse", "anschrift", "dirección"),
    "birth_date": ("born", "dob", "birthday", "birth", "née", "geboren", "nacido"),
    "national_id": ("ssn", "passport", "dni", "nif", "passeport", "ausweis"),
    "account": ("account", "card", "iban", "compte", "konto", "cuenta", "tarjeta"),
    "local_phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "spelled_email": ("email", "mail", "courriel", "correo"),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "key",
        "passwort",
        "contraseña",
    ),
    "harmless": (
        "version",
        "page",
        "chapter",
        "isbn",
        "order",
        "total",
        "commit",
        "checksum",
        "published",
        "updated",
    ),
}

_WORDS_BY_CLASS = {
    "title": TITLES,
    "given": GIVEN_NAMES,
    "street": STREET_SUFFIXES + STREET_PREFIXES,
    "month": MONTHS,
    **CONTEXT_KEYWORDS,
}
WORD_CLASSES = {
    word.lower(): name for name, words in _WORDS_BY_CLASS.items() for word in words
}
