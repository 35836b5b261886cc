-- uses: correlations
SELECT coin_a, coin_b, n_hours, correlation FROM correlations WHERE place <= 100
