"""A small synthetic dataset of labelled URLs, for bootstrapping a URL filter until real labels are available."""

import random
from itertools import product
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import complex_literal

# Keywords in the names of sites for gambling, adult content, drug sales, advertising, spam and piracy.
UNWANTED_TOPICS = """
    casino poker slots jackpot betting bets roulette gambling freespins lotto
    adult xxx porn sexcams escort nudes camgirls hentai erotic hookup
    viagra cialis pills steroids
    ads adserver adclick popunder tracker affiliate
    spam backlinks linkfarm payday getrich replica
    warez keygen crack torrent
""".split()

# Keywords in the names of benign sites. The last row holds hard negatives that share substrings with the unwanted
# keywords, so the model does not rely on those substrings alone.
WANTED_TOPICS = """
    herald weather council archives library university science museum mathematics encyclopedia dictionary teachers
    hospital nursing nutrition python developer linux database kitchen recipes railway hiking theatre football chess
    bookshop poetry astronomy bibliothek zeitung wissenschaft quotidien periodico ayuntamiento engineering wildlife
    essex alphabets diabetes caterpillar roads threads soundtrack specialist cracker spanish stream current
""".split()

NUM_NEUTRAL_NAMES = 60
_LETTERS = ascii_lowercase + 2 * "aeiou"

# Uninformative URL components, sampled the same way for both classes.
_COMMON_WORDS = """
    the my best top free new daily online live world city home club hub zone shop guide today news media central plus
    north green first real 24 365 web net info direct forum review group
""".split()
_PREFIXES = ("www.", "", "m.", "blog.", "en.")
_DOMAINS = (".example.com", ".example.net", ".example.org", ".example")
_PATH_TEMPLATES = (
    "/",
    "/en/{number}",
    "/de/{number}.html",
    "/fr/{word}/",
    "/{word}.php",
    "/es/{word}",
    "/{word}/{number}",
)
_HOST_TEMPLATES = (
    "{topic}{domain}",
    "{topic}-{word}{domain}",
    "{word}-{topic}{domain}",
    "{topic}{word}{domain}",
    "{word}{topic}{domain}",
    "{word}{domain}/{topic}",
)


def generate_example_urls(spark: SparkSession) -> DataFrame:
    """Generate ``(url, unwanted)`` rows with each keyword alone in a host, combined with common words, and in a path.

    Most real site names are uninformative, so random letter strings are included as benign examples.
    """
    rng, rows = random.Random(0), []
    neutral_names = [
        "".join(rng.choices(_LETTERS, k=rng.randint(4, 10)))
        for _ in range(NUM_NEUTRAL_NAMES)
    ]
    for topic, template in product(
        UNWANTED_TOPICS + WANTED_TOPICS + neutral_names, _HOST_TEMPLATES
    ):
        site = template.format(
            topic=topic, word=rng.choice(_COMMON_WORDS), domain=rng.choice(_DOMAINS)
        )
        path = rng.choice(_PATH_TEMPLATES).format(
            word=rng.choice(_COMMON_WORDS), number=rng.randrange(10_000)
        )
        rows.append(
            {
                "url": f"https://{rng.choice(_PREFIXES)}{site}{path}",
                "unwanted": topic in UNWANTED_TOPICS,
            }
        )
    rows_literal = complex_literal(rows, "array<struct<url string, unwanted boolean>>")
    return spark.range(1, numPartitions=1).select(F.inline_outer(rows_literal))
