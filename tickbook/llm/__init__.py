"""Training-data operators: scanning, near duplicates, language, mixing, scoring, archives, chats, search.

Each module holds one operator with its own options and outputs; :mod:`tickbook.llm.jobs`
has the jobs that apply them to whole tables.
"""
