"""Word lists for detecting person names, and alphabets for generating surrogate names."""

from typing import NamedTuple


class Script(NamedTuple):
    """An alphabet, identified by its Unicode script name, and its common given names."""

    name: str
    vowels: str
    consonants: str
    female_names: tuple[str, ...]
    male_names: tuple[str, ...]


# Given names that are also common words are excluded. The first vowel is the usual feminine suffix.
SCRIPTS = (
    Script(
        "Latin",
        "aeiou",
        "bdfgklmnprstvz",
        tuple(
            """Alice Amanda Ana Anna Barbara Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima
            Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
            Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Petra Priya Sarah Sofia
            Sophie Susan Ursula""".split()
        ),
        tuple(
            """Ahmed Alejandro Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David
            François George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis
            Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Pierre Rahul Richard
            Robert Stefan Thomas William Wolfgang""".split()
        ),
    ),
    Script(
        "Cyrillic",
        "аеиоу",
        "бвгдзклмнпрст",
        tuple(
            """Анастасия Анна Галина Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга
            Светлана Татьяна Юлия""".split()
        ),
        tuple(
            """Александр Алексей Андрей Виктор Дмитрий Евгений Иван Игорь Максим Михаил Николай
            Павел Сергей Юрий""".split()
        ),
    ),
    Script(
        "Greek",
        "αειου",
        "βγδκλμνπρτ",
        tuple("Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split()),
        tuple("Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split()),
    ),
)

# Honorifics. Capitalized words that follow one are treated as a name.
FEMALE_TITLES = ("Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra", "г-жа")
MALE_TITLES = ("Herr", "Monsieur", "Mr", "Señor", "Sr", "г-н")
NEUTRAL_TITLES = ("Dr", "Prof")

# Gendered patronymic and surname suffixes, as (masculine, feminine) pairs.
GENDERED_SUFFIXES = (
    ("ович", "овна"),
    ("евич", "евна"),
    ("ский", "ская"),
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ski", "ska"),
    ("ov", "ova"),
)
