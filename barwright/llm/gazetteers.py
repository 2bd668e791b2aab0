"""Lowercase word lists for PII detection."""


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames, mostly English, French, German and Spanish.
GIVEN_NAMES = _to_word_set("""
    ahmed alejandro alice amanda ana andrea andreas andrew anna anne anthony antonio barbara bob brian camille carlos
    carmen carol charles christopher claire daniel david elena elizabeth emily emma fatima francisco françois george
    hans helen isabel jacques james jane javier jean jennifer jessica john jose josé joseph juan julia jürgen karen
    kevin klaus laura linda lisa lucía luis manuel margaret maria maría marie mary matthew michael michel mohammed
    monika nancy nathalie olivia patricia paul pedro peter philippe pierre priya richard robert sabine sandra sarah
    sophie stefan steven susan thomas ursula william wolfgang
    """)
SURNAMES = _to_word_set("""
    adams allen anderson baker becker bernard brown campbell chen clark davis doe dubois dupont durand fernández
    fischer garcia garcía gómez gonzalez gonzález harris hernandez hoffmann jackson johnson jones khan kim kumar lee
    lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel pérez
    robinson rodriguez rodríguez sánchez schmidt schneider schulz singh smith taylor thompson wagner walker wang weber
    williams wilson wright zhang
    """)
STREET_TYPES = _to_word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)
TOP_LEVEL_DOMAINS = _to_word_set(
    "at ca ch co com de edu es eu fr gov info io it net nl org uk us"
)
IBAN_COUNTRIES = _to_word_set(
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se"
)

# Words that are often capitalised without being part of a person's name.
COMMON_WORDS = _to_word_set("""
    a airport an and association avenue bank center city college commons company corporation county das dear der die
    el for foundation from general group hello hi hospital in inc institute la le les license los ltd museum national
    new of on public river road school software states street the this to united university version with
    """)
# Context words indicating that the following number or code is not personal data.
NON_PII_CUES = _to_word_set(
    "build checksum commit digest doi hash invoice isbn md model order published release serial sha sku total version"
)

# Typical first and last words of a span, by PII type.
FIRST_WORDS = {"name": GIVEN_NAMES, "iban": IBAN_COUNTRIES}
LAST_WORDS = {
    "name": SURNAMES,
    "street_address": STREET_TYPES,
    "email": TOP_LEVEL_DOMAINS,
    "spelled_email": TOP_LEVEL_DOMAINS,
}
