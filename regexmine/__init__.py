"""regexmine: a Spark-native toolkit for corpora of real-world regular expressions.

It turns regex-execution logs into deduplicated, counted pattern and
pattern/subject tables, evaluates every pair with pluggable regex engines,
stores outcomes as baselines, reports where engines or versions disagree or
run slowly, and infers the character classes that patterns accept.
"""

__version__ = "0.1.0"
