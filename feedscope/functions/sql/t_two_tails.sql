-- Part of other statements. Both tails of Student's distribution beyond the columns `t` and `df`, by exp-sinh
-- quadrature of the density.
list_sum([
    exp(sinh(step / 32) - (df + 1) / 2 * ln(1 + pow(abs(t) + exp(sinh(step / 32)), 2) / df)) * cosh(step / 32)
    FOR step IN range(-150, 150)
]) / 16 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
