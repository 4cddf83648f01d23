"""Operators that prepare text corpora for language-model training.

``secrets``, ``chat``, ``substrings``, ``line_quality``, ``line_dedup``, ``simhash``, ``language``,
``contamination``, ``toxicity``, ``page_text``, ``packing``, ``periodic_runs`` and ``lexical_search`` each hold
one operator with a general interface over DataFrames; ``queries`` applies them to whole tables of a data folder.
"""

from wicker._worker import ship_by_value

ship_by_value(__name__)
