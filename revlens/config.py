"""Fixed business rules shared by the jobs.

The served states, the state-name codes and the category pattern define which
listings the curation keeps. They are parameters with these defaults wherever a
job takes them.
"""

# The seven served states, as two-letter codes (upper case, as listings carry them).
SERVED_STATES = ("PA", "NV", "NC", "IL", "OH", "AZ", "WI")

# Full state names of the served states and their lower-case codes, as the
# county-income sheet names states in full.
STATE_NAME_CODES = {
    "arizona": "az",
    "pennsylvania": "pa",
    "nevada": "nv",
    "north carolina": "nc",
    "ohio": "oh",
    "illinois": "il",
    "wisconsin": "wi",
}

# A listing is a restaurant when its categories text contains this substring.
RESTAURANT_MARK = "Restaurant"

# Income-sheet rows that are header lines held as data.
INCOME_HEADER_LABELS = ("GEO.display-label", "Geography")

# Classifier settings.
NUM_HASH_FEATURES = 65536
MIN_DOC_FREQ = 5
MAX_ITER = 100

# Label coding: 0.0 marks a deceptive review, 1.0 a genuine one.
DECEPTIVE = 0.0
GENUINE = 1.0

# Train/test split: seed and the share of rows held out (one in ten).
SPLIT_SEED = 100
SPLIT_BUCKETS = 10

# Copies of each deceptive training example after the split.
DECEPTIVE_COPIES = 4

# Term profiles keep this many terms per business.
TOP_TERMS = 100

# Default English stop words of Spark ML's StopWordsRemover (181 words), in
# that list's own order. Term profiles drop a term whose lower-case form is one
# of these.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
""".split())
