SELECT word1, word2, uses, texts, log2(uses * all_uses / (first_uses * second_uses)) AS pmi,
    2 * uses / (first_uses + second_uses) AS dice
FROM pair_totals WHERE uses >= 5
