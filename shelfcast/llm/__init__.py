"""Operations for preparing language-model training data at corpus scale.

One module per operation; ``queries`` applies them to a folder of tables.
Every operation takes a DataFrame and column names, keeps its intermediate
tables in the shared checkpoint folder and never needs one machine to hold
the corpus.
"""
