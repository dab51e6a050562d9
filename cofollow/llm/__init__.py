"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scanning and mixing.

Operators read only the columns they specify, so extra columns never interfere. Operators that report on documents
return one row per input row, including duplicate rows and null ids. Operators that filter or rewrite documents
preserve all input columns. Null text is treated as an empty string, and empty input produces an empty result.
"""
