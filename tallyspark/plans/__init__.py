"""Whole queries over a data folder, and end-to-end jobs that save their outputs.

* ``words``      - token counting, searching and ranking over word lines and the shared corpora
* ``numbers``    - parsing, quarantining and aggregating number tokens
* ``countfiles`` - reading back, cleaning and combining saved key<TAB>count files
* ``files``      - the file listing: redeliveries and late arrivals
* ``jobs``       - file-to-file jobs with text outputs, quarantines and one-line answers
* ``corpus``     - one operator at a time over the shared tables, sources and sinks included
* ``sql``        - reference SQL for DuckDB that states what each query returns
"""
