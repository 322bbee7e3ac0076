"""Operations that prepare text for language-model training.

Every operator takes a DataFrame with an id column and a text column and reads
nothing else of it, so extra columns never clash with its own.
"""
