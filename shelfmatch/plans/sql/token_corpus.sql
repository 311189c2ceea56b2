SELECT side, id, tokens FROM corpus
