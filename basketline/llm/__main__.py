from basketline.llm.cli import main

main()
