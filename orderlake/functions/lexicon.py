"""Word lists of the review classifiers (Portuguese, accents already folded).

Two classifiers exist on purpose. The keyword classifier matches substrings of
the lower-cased message only; the lexicon classifier works on the normalized
title and message, counting whole tokens for sentiment and substrings for
delivery complaints.
"""

from __future__ import annotations

# Keyword classifier: delivery-complaint substrings.
KEYWORD_COMPLAINT = (
    "atraso", "atrasou", "nao recebi", "nao chegou", "demora", "demorou",
    "prazo", "entrega", "extraviado", "perdido",
)

# Keyword classifier: negative substrings (checked first) and positive substrings.
KEYWORD_NEGATIVE = ("pessimo", "horrivel", "problema", "defeito", "quebrado", "ruim", "cancelado")
KEYWORD_POSITIVE = ("excelente", "otimo", "perfeito", "rapido", "recomendo", "amei", "qualidade")

# Lexicon classifier: positive tokens.
LEXICON_POSITIVE = (
    "excelente", "otimo", "perfeito", "rapido", "recomendo", "amei", "qualidade",
    "adorei", "satisfeito", "parabens", "pontual", "lindo", "funciona", "gostei",
    "maravilhoso", "chegou", "bom", "rapida", "entregou", "certo", "correto",
    "recomendado", "feliz", "contente",
)

# Lexicon classifier: negative tokens. The two-word entry can never equal a
# single token; it is kept as part of the published list.
LEXICON_NEGATIVE = (
    "pessimo", "horrivel", "problema", "defeito", "quebrado", "ruim", "cancelado",
    "errado", "fraude", "estragado", "decepcionante", "lento", "lenta", "triste",
    "insatisfeito", "nao funcionou", "parou", "falhou",
)

# Lexicon classifier: delivery-complaint substrings.
LEXICON_COMPLAINT = KEYWORD_COMPLAINT + (
    "transportadora", "correios", "sumiu", "nao apareceu", "atrasada", "atrasado",
)

# Accent folding applied by text normalization: each accented letter and its plain letter.
ACCENTED = "áàãâäéèêëíìîïóòõôöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"
