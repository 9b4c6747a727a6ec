"""Article tokenization shared by the text models."""

from pyspark.ml import Transformer
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover


def build_tokenizer_stages(input_col: str, output_col: str) -> list[Transformer]:
    """Build pipeline stages that tokenize a text column and remove English stop words."""
    return [
        RegexTokenizer(
            inputCol=input_col,
            outputCol="tokens",
            pattern=r"[^\p{L}\p{M}]+",
            minTokenLength=2,
        ),
        StopWordsRemover(inputCol="tokens", outputCol=output_col, caseSensitive=True),
    ]
