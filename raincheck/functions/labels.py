"""Russian report labels and the thresholds used to assign them.

Dashboards match on these strings, so they are part of the output contract. Comparisons are strict,
the first matching rule applies, and nulls fall through to the default label.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback top category for a store-day with no known products.
UNDEFINED_CATEGORY = "Не определено"

# Strength of the correlation between temperature and sales.
STRONG_POSITIVE = "Сильная положительная корреляция"
MODERATE_POSITIVE = "Умеренная положительная корреляция"
STRONG_NEGATIVE = "Сильная отрицательная корреляция"
MODERATE_NEGATIVE = "Умеренная отрицательная корреляция"
WEAK_CORRELATION = "Слабая корреляция"

# Stock recommendations.
STOCK_UP_WHEN_SUNNY = "Увеличить запасы в солнечные дни"
ORDER_FEWER_PERISHABLES = "Сократить заказы скоропортящихся товаров"
FORECAST_WITH_WEATHER = (
    "Сильная зависимость - использовать погодный фактор в прогнозировании"
)
NO_CLEAR_CORRELATION = "Нет явной зависимости"

# Month-over-month trend.
RISING = "📈 Рост"
FALLING = "📉 Падение"
UNCHANGED = "➡️ Без изменений"

# Store sales relative to the city average.
ABOVE_AVERAGE = "Выше среднего"
BELOW_AVERAGE = "Ниже среднего"
NEAR_AVERAGE = "✓ В пределах нормы"

# Thresholds on |r| above which a correlation is moderate, actionable, strong and predictive.
MODERATE_R = 0.2
ACTIONABLE_R = 0.3
STRONG_R = 0.5
PREDICTIVE_R = 0.7
# Stores within this percentage of their city's mean are labelled near average.
NEAR_AVERAGE_PERCENT = 20


def _label_by_sign(value: Column, positive_label: str, negative_label: str) -> Column:
    return F.when(value > 0, positive_label).when(value < 0, negative_label)


def label_correlation_strength(r: Column) -> Column:
    """Label the strength and direction of a correlation."""
    strong_label = F.when(
        F.abs(r) > STRONG_R, _label_by_sign(r, STRONG_POSITIVE, STRONG_NEGATIVE)
    )
    moderate_label = F.when(
        F.abs(r) > MODERATE_R, _label_by_sign(r, MODERATE_POSITIVE, MODERATE_NEGATIVE)
    )
    return F.coalesce(strong_label, moderate_label, F.lit(WEAK_CORRELATION))


def label_stock_recommendation(r: Column, weather_condition: Column) -> Column:
    """Return a stock recommendation from a store's sales-temperature correlation under a weather condition."""
    return (
        F.when((weather_condition == "Clear") & (r > ACTIONABLE_R), STOCK_UP_WHEN_SUNNY)
        .when(
            (weather_condition == "Rain") & (r < -ACTIONABLE_R), ORDER_FEWER_PERISHABLES
        )
        .when(F.abs(r) > PREDICTIVE_R, FORECAST_WITH_WEATHER)
        .otherwise(NO_CLEAR_CORRELATION)
    )


def label_trend(change: Column) -> Column:
    """Label the direction of a change in sales."""
    return F.coalesce(_label_by_sign(change, RISING, FALLING), F.lit(UNCHANGED))


def label_vs_average(sales: Column, peer_total: Column, peer_count: Column) -> Column:
    """Label sales relative to the peer average. Avoids division so threshold comparisons are exact."""
    scaled_deviation = sales * peer_count - peer_total
    exceeds_threshold = (
        F.abs(scaled_deviation) * 100 > peer_total * NEAR_AVERAGE_PERCENT
    )
    return F.when(
        exceeds_threshold,
        _label_by_sign(scaled_deviation, ABOVE_AVERAGE, BELOW_AVERAGE),
    ).otherwise(NEAR_AVERAGE)
